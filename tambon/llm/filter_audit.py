"""What each document filter removes, alone and beside the others.

Filters overlap, so how much one removes depends on those before it. With five
filters there are 32 coalitions; one pass over the documents tabulates what each
coalition removes. Everything else follows from that table: a filter's step in
any order removes the difference of two coalitions, and its Shapley value, the
mean over all orders, is the constrained least squares fit of the table by one
number per filter. That fit is solved in rationals, so the values are exact.

Defined cases: null texts are empty; rows without a part belong to part ''; a
row without an id is no copy; rows with equal ids are no copies of each other.
An empty table gives no rows.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.session import materialize

#: A: few words, B: few different words, C: many capitals, D: symbols of code
#: and tables, E: a copy of a text with a smaller id.
FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"


def shapley_weights(players: int) -> list[list[Fraction]]:
    """The Shapley value of each player as weights of the 2**players coalition
    values, by the bits of the coalition.

    The values x minimise, over all coalitions S but the empty and the full one,
    the sum of kernel(S) * (v(S) - v(empty) - x(S))**2, and add up to v(full) -
    v(empty). The normal equations with that constraint are solved once for all v.
    """
    if players == 1:
        return [[Fraction(-1), Fraction(1)]]
    full = (1 << players) - 1
    rows = [[Fraction(0)] * (players + 1 + full + 1) for _ in range(players + 1)]
    for s in range(1, full):
        size = s.bit_count()
        kernel = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if s >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += kernel
            rows[i][players + 1 + s] += kernel
            rows[i][players + 1] -= kernel
    for i in range(players):
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][-1], rows[players][players + 1] = Fraction(1), Fraction(-1)
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [row[players + 1 :] for row in rows[:players]]


def audit(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step from `judged`: `part`,
    `failed` (bit i: the row fails filter i), `good` and `toxic` (boolean).

    `shapley` is the sum over all orders, an integer.
    """
    tally = judged.groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    everyone = (1 << len(filters)) - 1

    def removals(count: str) -> Column:
        """What each coalition removes, by its bits."""
        return F.expr("array(" + ",".join(f"sum(if(failed & {s} != 0, {count}, 0))" for s in range(everyone + 1)) + ")")

    table = tally.groupBy("part").agg(F.sum("docs").alias("total"), *(removals(c).alias(c) for c in ("docs", "good", "toxic")))
    orders = factorial(len(filters))
    values = ["+".join(f"({int(w * orders)}) * docs[{s}]" for s, w in enumerate(row)) for row in shapley_weights(len(filters))]
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(filters[k] for k in order), step, i, before, before | 1 << i))
            before |= 1 << i
    plan = F.from_json(
        F.lit("[" + ",".join(f'{{"o":"{o}","s":{s},"i":{i},"b":{b},"a":{a}}}' for o, s, i, b, a in steps) + "]"),
        "array<struct<o:string,s:int,i:int,b:int,a:int>>",
    )
    each = table.withColumn("shapley", F.expr(f"array({', '.join(values)})")).withColumn("at", F.explode(plan))
    before, after, own = F.col("at.b"), F.col("at.a"), F.col("at.i")

    def lost(count: str) -> Column:
        return F.col(count)[after] - F.col(count)[before]

    alone = F.element_at(F.array(*(F.col("docs")[1 << i] for i in range(len(filters)))), own + 1)
    others = F.element_at(F.array(*(F.col("docs")[everyone ^ 1 << i] for i in range(len(filters)))), own + 1)
    return each.select(
        "part",
        F.col("at.o").alias("filter_order"),
        F.col("at.s").alias("step"),
        (F.col("total") - F.col("docs")[after]).alias("kept"),
        lost("docs").alias("removed"),
        (alone - lost("docs")).alias("redundant"),
        (F.col("docs")[everyone] - others).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.col("shapley")[own].alias("shapley"),
    )


def judge(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """`part`, `failed`, `good` and `toxic` of each row of `docs` (`doc_id`,
    `text`); `labels` has `doc_id`, `quality` and `toxic`."""
    whole = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), whole.alias("text"), F.array_remove(F.split(whole, SPACE), "").alias("words"))
    counted = split.select(
        "doc_id",
        "part",
        F.size("words").alias("n"),
        F.size(F.array_distinct("words")).alias("distinct"),
        F.char_length("text").alias("chars"),
        F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"),
        F.col("text").rlike("[#$%&*|]").alias("symbols"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    rules = [F.col("n") < 50, 100 * F.col("distinct") < 65 * F.col("n"), 100 * F.col("capitals") > 5 * F.col("chars"), F.col("symbols")]
    failed = sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))
    # Few bytes a document are left of its text; both branches below read them.
    tested = materialize(counted.select("doc_id", "part", "digest", failed.alias("failed")), "filter-failures")
    first = tested.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = tested.join(first.hint("merge"), ["digest", "doc_id"], "left").join(marks.hint("merge"), "doc_id", "left")
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return joined.select("part", (F.col("failed") + F.when(copy, 1 << 4).otherwise(0)).alias("failed"), "good", "toxic")


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each source, in all their
    orders, and how many good and toxic documents that costs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return audit(judge(docs, spark.read.parquet(f"{folder}/labels.parquet")))
