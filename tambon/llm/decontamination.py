"""Benchmark decontamination by winnowing, with DataFrame functions only.

A benchmark item matches where `WINDOW` of its words in a row occur in a
document; a shorter item where all its words do. Every such window is
fingerprinted by the smallest hash among its k-grams, so a shared window always
shares its fingerprint, while a document needs only a few distinct fingerprints
for all its windows. Fingerprints are joined first; the windows behind each hit
are then compared word by word and extended to the full run of hit words.

Defined cases: null texts and texts without words have no windows and are
clean; repeated rows get equal results; items with equal windows all count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.session import materialize

WINDOW = 13
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII other than digits and lower-case letters; the second leaves upper case in words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def _each(last: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of 1 to `last`; empty where `last` is below 1."""
    return F.transform(F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")), body)


def fingerprints(tokens: Column, window: int) -> Column:
    """The fingerprint of each window of that many words: its smallest k-gram hash."""
    gram = min(GRAM, window)
    span = window - gram + 1
    hashes = _each(F.size(tokens) - gram + 1, lambda i: F.xxhash64(F.slice(tokens, i, gram)))
    if span == 1:
        return hashes
    return _let(hashes, lambda h: _each(F.size(h) - span + 1, lambda i: F.array_min(F.slice(h, i, span))))


def _marked_windows(tokens: Column, window: int) -> Column:
    """Start and words of the windows whose fingerprint is in the column `marks`."""
    starts = _let(
        fingerprints(tokens, window),
        lambda m: F.filter(_each(F.size(m), lambda i: F.when(F.array_contains("marks", m[i - 1]), i)), lambda i: i.isNotNull()),
    )
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.array_join(F.slice(tokens, i, window), " ").alias("passage")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document with a hit, told by `doc_id` and `text_hash`: `n_hit`
    words inside matching windows and the `items` that match, as sorted strings."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).filter("size(w) > 0")
    sizes = items.select(F.least(F.size("w"), F.lit(WINDOW)).alias("n"), "item_id", "w")
    lengths = sorted(r["n"] for r in sizes.select("n").distinct().collect())  # at most WINDOW values
    own = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = None
    for n in lengths:
        same = sizes.filter(F.col("n") == n)
        marks = materialize(same.select(F.explode(fingerprints(F.col("w"), n)).alias("mark")).distinct(), "benchmark-marks")
        passages = materialize(
            same.select("item_id", F.explode(_each(F.size("w") - n + 1, lambda i: F.array_join(F.slice("w", i, n), " "))).alias("passage")).distinct(),
            "benchmark-passages",
        )
        marked = own.select("doc_id", "text_hash", F.explode(_let(words(F.col("text")), lambda w: F.array_distinct(fingerprints(w, n)))).alias("mark"))
        hits = materialize(marked.join(marks, "mark").groupBy("doc_id", "text_hash").agg(F.collect_set("mark").alias("marks")), "document-marks")
        near = own.alias("d").join(hits.hint("merge").alias("h"), F.expr("d.doc_id <=> h.doc_id and d.text_hash = h.text_hash")).select("d.*", "marks")

        opened = near.dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", F.explode(_let(words(F.col("text")), lambda w: _marked_windows(w, n))).alias("x"))
        exact = opened.select("doc_id", "text_hash", "x.start", "x.passage").join(passages, "passage")
        exact = exact.select("doc_id", "text_hash", "item_id", "start", (F.col("start") + n).alias("end"))
        found = exact if found is None else found.union(exact)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, text_hash long, n_hit long, items array<string>")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(
            F.greatest(a["until"], x["end"]).alias("until"),
            (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["until"], x["start"]))).alias("n"),
        ),
    )
    return materialize(
        found.groupBy("doc_id", "text_hash").agg(covered["n"].alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")), "contamination"
    )


def judge(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with `n_words`, `n_hit`, `items` and `contaminated`: at least one
    word in twenty lies in a benchmark passage."""
    found = contamination(docs, benchmark).toDF("_id", "_hash", "n_hit", "items")
    rows = docs.drop("n_words", "n_hit", "items", "contaminated")
    keyed = rows.withColumn("n_words", F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long"))
    hashed = keyed.withColumn("_text_hash", F.xxhash64("text"))
    joined = hashed.join(found, F.expr("doc_id <=> _id and _text_hash = _hash"), "left")
    return joined.select(
        *keyed.columns, F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    judged = judge(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` without those that a benchmark contaminates."""
    return judge(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).filter("not contaminated").select(*docs.columns)
