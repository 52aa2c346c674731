"""Approximate and learned results judged against exact computations:
sketch percentiles by rank error, sketch distinct counts by relative
error, and the category classifier by held-out accuracy."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from tambon.plans import api
from tambon.sources.tables import Tables

from comparison import duck


def test_approx_percentiles_within_rank_error(spark, mid_dir):
    got = {(r.method, r.route, r.day): r for r in api.run_api_latency_percentiles_approx(spark, mid_dir).collect()}
    rows = api.clean_requests(Tables(spark, mid_dir).api_logs).select(
        "method", "route", F.to_date("request_time").alias("day"), "response_time_ms").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.method, r.route, r.day), []).append(r.response_time_ms)
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key].requests == len(values)
        vals = sorted(v for v in values if v is not None)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = getattr(got[key], name)
            if not vals:
                assert v is None
                continue
            n = len(vals)
            allowed = max(1.0, 0.01 * n)
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert v in vals
            assert lo - allowed <= q * n <= hi + allowed


def test_approx_distinct_clients_within_bounds(spark, mid_dir):
    got = {(r.tenant_id, r.request_date): (r.approx_clients, r.weekly_clients)
           for r in api.run_approx_distinct_api_clients(spark, mid_dir).collect()}
    con = duck(mid_dir)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(api.EXACT_DISTINCT_API_CLIENTS_SQL).fetchall()}
    assert set(got) == set(exact)
    errors = []
    for k, (d, w) in exact.items():
        for e, a in ((d, got[k][0]), (w, got[k][1])):
            errors.append(abs(a - e) / max(e, 1))
    assert max(errors) <= 0.10
    assert sum(1 for e in errors if e <= 0.05) >= math.ceil(0.95 * len(errors))
