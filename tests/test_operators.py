"""Operator tests on small frames built here, with odd rows: ties, nulls,
boundaries, repeated deliveries, cycles. Where no SQL states the result,
the operator is compared with a brute-force computation in Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tambon.functions.numeric import ratio_half_up
from tambon.operators.sessions import gap_sessions
from tambon.operators import components, similarity
from tambon.operators.similarity import jaccard_self_join
from tambon.plans.access import tree_closure
from tambon.plans.documents import audit_json_diff, audit_json_keys, audit_replay_state
from tambon.operators.components import connected_components
from tambon.streaming.late import late_rows

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)


def test_ratio_half_up_matches_decimal(spark):
    cases = [(1, 8, 2), (17, 8, 2), (-17, 8, 2), (423, 200, 2), (2, 3, 4), (0, 5, 2), (5, 0, 2), (12495, 100000, 2)]
    df = spark.createDataFrame(cases, "n long, d long, s int")
    got = [r[0] for r in df.select(*[ratio_half_up(F.col("n"), F.col("d"), 2, 10)]).collect()]
    for (n, d, _), g in zip(cases, got):
        if d == 0:
            assert g is None
        else:
            q = Decimal(n) / Decimal(d)
            assert g == q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_gap_sessions_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 7}"  # one key holds two thirds of the rows
        t = T0 + dt.timedelta(minutes=rng.choice([0, 5, 30, 31, 90, 600]) * rng.random() * 40)
        rows.append((f"id{i:04d}", key, t))
    # exactly the gap apart continues a session
    rows += [("x1", "edge", T0), ("x2", "edge", T0 + dt.timedelta(minutes=30)),
             ("x3", "edge", T0 + dt.timedelta(minutes=60, seconds=1))]
    df = spark.createDataFrame(rows, "id string, k string, t timestamp_ntz")
    got = {(r.id, r.session_no) for r in gap_sessions(df, "k", "t", 30 * 60, bucket_seconds=900, tiebreak="id").collect()}
    expected = set()
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_key.setdefault(r[1], []).append(r)
    for k, rs in by_key.items():
        n, prev = 0, None
        for rid, _, t in rs:
            if prev is None or (t - prev) > dt.timedelta(minutes=30):
                n += 1
            expected.add((rid, n))
            prev = t
    assert got == expected
    assert {r for r in got if r[0].startswith("x")} == {("x1", 1), ("x2", 1), ("x3", 2)}


def test_jaccard_self_join_against_brute_force(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(25)]
    base = [set(rng.sample(vocab, rng.randint(1, 8))) for _ in range(40)]
    rows = []
    for i in range(160):
        s = set(base[i % 40])
        if rng.random() < 0.5:
            s.add(rng.choice(vocab))
        rows.append((f"d{i:03d}", f"b{i % 3}", sorted(s)))
    rows.append(("empty1", "b0", []))
    rows.append(("empty2", "b0", []))
    df = spark.createDataFrame(rows, "id string, blk string, s array<string>")
    for t in (0.5, 0.7, 0.8):
        got = {(r[0], r[1]) for r in jaccard_self_join(df, "id", "s", t, ["blk"]).collect()}
        expected = set()
        for a, b in itertools.combinations(sorted(rows), 2):
            if a[1] != b[1] or not a[2] or not b[2]:
                continue
            A, B = set(a[2]), set(b[2])
            if len(A & B) / len(A | B) >= t:
                expected.add((a[0], b[0]))
        assert got == expected


def test_jaccard_join_with_many_equal_sets_and_a_common_element(spark):
    rows = [(n, ["all", "a", "b", "c"]) for n in range(2000)]
    rows += [(2000, ["c", "b", "a", "all", "d"]), (2001, ["all", "x"]), (2002, ["all", "y", "x"]), (2003, ["all"]), (2004, []), (2005, None)]
    found = jaccard_self_join(spark.createDataFrame(rows, "id long, s array<string>"), "id", "s", 0.6).cache()
    assert {(r.similarity, r["count"]) for r in found.groupBy("similarity").count().collect()} == {(1.0, 1999000), (0.8, 2000), (2 / 3, 1)}
    assert found.where("a_id >= b_id").isEmpty() and found.distinct().count() == 2001001


def test_jaccard_join_keeps_no_pairs_that_only_share_common_elements(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(n, [f"w{k}" for k in rng.sample(range(80), 30)]) for n in range(400)]
    rows.append((400, rows[0][1][1:]))
    kept = []
    find = similarity._candidates
    monkeypatch.setattr(similarity, "_candidates", lambda *a: kept.append(find(*a)) or kept[0])
    found = jaccard_self_join(spark.createDataFrame(rows, "id long, s array<string>"), "id", "s", 0.7).collect()
    assert [(r.a_id, r.b_id) for r in found] == [(0, 400)]
    assert kept[0].count() < 100  # of 80,200 pairs, nearly all of which share a rare element


def test_connected_components_of_a_long_chain_store_little(spark, monkeypatch):
    places = list(range(2000))
    random.Random(7).shuffle(places)
    stored = []
    write = components.materialize
    monkeypatch.setattr(components, "materialize", lambda *a: stored.append(write(*a)) or stored[-1])
    found = connected_components(spark.createDataFrame(list(zip(places, places[1:], strict=False)), "src long, dst long"))
    assert {tuple(r) for r in found.collect()} == {(n, 0) for n in range(2000)}
    assert sum(f.count() for f in stored) < 8 * 2000  # all rounds together


def test_connected_components_against_union_find(spark):
    rng = random.Random(11)
    edges = [(f"n{rng.randint(0, 60):02d}", f"n{rng.randint(0, 60):02d}") for _ in range(45)]
    edges += [("c0", "c1"), ("c1", "c2"), ("c2", "c3"), ("c3", "c4")]  # a chain
    edges = [(a, b) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    expected = {x: min(g) for g in groups.values() for x in g}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.label for r in connected_components(df).collect()}
    assert got == expected


def test_tree_closure_with_cycle_and_missing_parent(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "zz"), ("x", "y"), ("y", "x")]
    df = spark.createDataFrame(rows, "team_id string, parent_team_id string")
    got = {(r.ancestor_id, r.team_id, r.depth) for r in tree_closure(df, "team_id", "parent_team_id").collect()}
    assert ("a", "c", 2) in got and ("b", "c", 1) in got and ("c", "c", 0) in got
    assert ("zz", "d", 1) not in got  # a missing parent ends the chain
    assert {g for g in got if g[1] == "x"} == {("x", "x", 0), ("y", "x", 1)}  # the cycle stops
    assert sum(1 for g in got if g[2] == 0) == len(rows)


def test_late_rows_against_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        t = T0 + dt.timedelta(hours=i * 0.5 - rng.choice([0, 0, 0, 2, 8, 30]))
        rows.append((f"L{i:04d}", t, ((i // 100) << 33) | (i % 100)))  # three input splits
    rows.append(("L0003", rows[3][1], (3 << 33) | 1))  # a repeated delivery arrives again
    df = spark.createDataFrame(rows, "workflow_log_id string, action_datetime timestamp_ntz, _seq long")
    got = {r.workflow_log_id: r.high_mark for r in late_rows(df, 6.0).collect()}
    expected, seen, high = {}, set(), None
    for rid, t, _ in sorted(rows, key=lambda r: r[2]):
        if rid in seen:
            continue
        seen.add(rid)
        if high is not None and t < high - dt.timedelta(hours=6):
            expected[rid] = high
        high = t if high is None else max(high, t)
    assert got == expected


def _audit(spark, rows):
    # made-up audit entries for the test
    return spark.createDataFrame(
        rows,
        "audit_id string, tenant_id string, user_id string, action string, entity_type string, entity_id string, "
        "old_values string, new_values string, ip_address string, user_agent string, created_at timestamp_ntz",
    )


def test_audit_json_diff_ignores_order_and_number_format(spark):
    rows = [
        ("a1", "t", None, "UPDATE", "complaint", "c1", '{"x": 1.0, "y": {"b": 1, "a": [1, 2]}}',
         '{"y": {"a": [1, 2], "b": 1}, "x": 1}', None, None, T0),
        ("a2", "t", None, "UPDATE", "complaint", "c1", '{"n": 5, "gone": true, "arr": [1, 2]}',
         '{"n": "5", "new": null, "arr": [2, 1]}', None, None, T0),
        ("a3", "t", None, "UPDATE", "team", "t1", "not json", '{"k": 1}', None, None, T0),
    ]
    got = {(r.audit_id, r.key): (r.change, r.old_value, r.new_value) for r in audit_json_diff(_audit(spark, rows)).collect()}
    assert got == {
        ("a2", "n"): ("CHANGED", "5", '"5"'),
        ("a2", "gone"): ("REMOVED", "true", None),
        ("a2", "new"): ("ADDED", None, "null"),
        ("a2", "arr"): ("CHANGED", "[1,2]", "[2,1]"),
    }


def test_audit_keys_and_replay(spark):
    rows = [
        ("a1", "t", None, "UPDATE", "complaint", "c1", '{"current_status_id": "s1"}',
         '{"current_status_id": "s2", "is_public_view": true}', None, None, T0),
        ("a2", "t", None, "UPDATE", "complaint", "c1", None,
         '{"current_status_id": null, "assigned_team_id": "tm"}', None, None, T0 + dt.timedelta(hours=1)),
        ("a0", "t", None, "UPDATE", "complaint", "c1", None,
         '{"current_status_id": "s0", "priority_code": 7}', None, None, T0 - dt.timedelta(hours=1)),
    ]
    keys = {(r.side, r.key): (r.documents, list(r.types)) for r in audit_json_keys(_audit(spark, rows)).collect()}
    assert keys[("new", "current_status_id")] == (3, ["null", "string"])
    assert keys[("new", "priority_code")] == (1, ["number"])
    assert keys[("old", "current_status_id")] == (1, ["string"])
    r = audit_replay_state(_audit(spark, rows)).collect()[0]
    assert (r.current_status_id, r.assigned_team_id, r.priority_code, r.is_public_view) == ("s2", "tm", "7", "true")
    assert r.last_changed_at == T0 + dt.timedelta(hours=1)


def test_group_row_number_spreads_a_hot_group(spark):
    from tambon.operators.ranking import group_row_number, ntile_of

    rng = random.Random(2)
    rows = [("hot" if i % 5 else f"g{i % 3}", round(rng.random() * 100, 1), f"r{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, id string").repartition(6)
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    got = {r.id: (r._rn, r._n, r.q) for r in group_row_number(df, ["g"], ["v", "id"]).select(
        "id", "_rn", "_n", ntile_of(F.col("_rn"), F.col("_n"), 4).alias("q")).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    by_group = {}
    for g, v, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_group.setdefault(g, []).append(i)
    for g, ids in by_group.items():
        n = len(ids)
        base, extra = divmod(n, 4)
        sizes = [base + 1] * extra + [base] * (4 - extra)
        tiles = [t + 1 for t, s in enumerate(sizes) for _ in range(s)]
        for pos, i in enumerate(ids, start=1):
            assert got[i] == (pos, n, tiles[pos - 1])
