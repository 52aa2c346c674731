"""The filter audit against removing documents one filter after another."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations
from math import factorial

from pyspark.sql import functions as F

from tambon.llm import filter_audit
from tests.llm.corpus import SCHEMA, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(name: int | None, text: str, first: dict[str, int]) -> list[bool]:
    words = WORD.findall(text)
    return [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(re.search("[#$%&*|]", text)),
        name is not None and first.get(text, name) < name,
    ]


def test_every_order_equals_removing_step_by_step(spark):
    docs = [(n, t, lang, None if n % 5 == 0 else f"s{n % 2}", c) for n, t, lang, _, c in odd_documents()]
    docs += [(None, "", "en", "s1", 0), (100, "a | b", "en", "s0", 5), (100, "a | b", "en", "s0", 5), (101, "ABC " * 60, "en", "", 240)]
    labels = {n: (n % 2, int(n % 3 == 0)) for n in range(0, 30)}
    first: dict[str, int] = {}
    for name, text, *_ in docs:
        if name is not None:
            first[text or ""] = min(name, first.get(text or "", name))
    parts = defaultdict(list)
    for name, text, _, part, _ in docs:
        parts[part or ""].append((failures(name, text or "", first), *labels.get(name, (0, 0))))
    expected = set()
    for part, rows in parts.items():
        steps, removed = [], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                i = "ABCDE".index(name)
                gone, left = [r for r in left if r[0][i]], [r for r in left if not r[0][i]]
                removed[name] += len(gone)
                earlier = sum(r[0][i] for r in rows) - len(gone)
                alone = sum(r[0][i] and sum(r[0]) == 1 for r in rows)
                steps.append((part, "".join(order), step, len(left), len(gone), earlier, alone, sum(r[1] for r in gone), sum(r[2] for r in gone), name))
        expected |= {(*s[:-1], removed[s[-1]]) for s in steps}
    clashing = spark.createDataFrame(docs, SCHEMA).withColumn("failed", F.lit(7)).withColumn("words", F.lit("x")).repartition(3)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_audit.audit(filter_audit.judge(clashing, marks)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_no_documents_give_no_rows(spark, no_documents):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.judge(no_documents, marks)).count() == 0


def test_fitted_weights_are_the_means_over_all_orders():
    for players in (1, 2, 3, 5):
        for i, row in enumerate(filter_audit.shapley_weights(players)):
            for coalition, weight in enumerate(row):
                others = (coalition & ~(1 << i)).bit_count()
                share = Fraction(factorial(others) * factorial(players - others - 1), factorial(players))
                assert weight == (share if coalition >> i & 1 else -share)
