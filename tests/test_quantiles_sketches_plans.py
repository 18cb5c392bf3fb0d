"""Quantiles against a brute-force nearest rank, sketch error bounds, and plan shape."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logsift.operators.parse import parse_requests
from logsift.operators.quantiles import approx_quantiles, nearest_rank_quantiles
from logsift.plans import log_reports as lr
from logsift.plans import report_sql as sql
from logsift.plans.layout import access_lines
from tests.conftest import duck, rows_of_duck

PROBS = (("p50", Decimal("0.5")), ("p90", Decimal("0.9")), ("p99", Decimal("0.99")))


def brute(values):
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    out = [n]
    for _, p in PROBS:
        out.append(xs[math.ceil(p * n) - 1] if n else None)
    return tuple(out)


def quantiles_of(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    return tuple(nearest_rank_quantiles(df, "x", PROBS).first())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 2**62), st.integers(0, 3000)), max_size=60))
def test_exact_quantiles_match_brute_force(spark, values):
    assert quantiles_of(spark, values) == brute(values)


def test_exact_quantiles_large_and_skewed(spark):
    rng = random.Random(7)
    values = [0] * 500 + [rng.randrange(0, 10**9) for _ in range(3000)] + [2**63 - 1] * 3 + [None] * 9
    assert quantiles_of(spark, values) == brute(values)


def test_exact_quantiles_empty(spark):
    assert quantiles_of(spark, [None, None]) == (0, None, None, None)


def test_approx_quantiles_rank_error(spark, tables_dirs):
    d = tables_dirs["sf0.01"]
    requests = parse_requests(access_lines(spark, d))
    sizes = sorted(r[0] for r in requests.select("response_size").collect() if r[0] is not None)
    got = approx_quantiles(requests, "response_size").first()
    n = len(sizes)
    assert got.n == n
    for name, p in PROBS:
        v = got[name]
        lo = sizes.index(v) + 1
        hi = n - sizes[::-1].index(v)
        target = math.ceil(p * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_distinct_bounds(spark, tables_dirs, scale):
    d = tables_dirs[scale]
    con = duck(d)
    per_day = {r[0]: (r[1], r[2]) for r in rows_of_duck(
        con, sql._PARSED + 'SELECT "timestamp", count(*), count(DISTINCT client_ip) FROM parsed GROUP BY 1')}
    got = {r.timestamp: (r.requests, r.distinct_clients) for r in lr.approx_distinct_clients_per_day(spark, d).collect()}
    assert set(got) == set(per_day)
    for k, (req, dc) in per_day.items():
        assert got[k][0] == req
        if dc <= 1000:
            assert got[k][1] == dc
        assert abs(got[k][1] - dc) <= 0.02 * dc
    total = rows_of_duck(con, sql.DISTINCT_CLIENT_COUNT)[0][0]
    est = lr.approx_distinct_clients(spark, d).first()[0]
    assert abs(est - total) <= 0.02 * total and (total > 1000 or est == total)


def test_approx_top_endpoints_bounds(spark, tables_dirs):
    d = tables_dirs["sf0.01"]
    con = duck(d)
    counts = dict(rows_of_duck(con, sql._PARSED + "SELECT endpoint, count(*) FROM labelled WHERE NOT is_asset GROUP BY 1"))
    n = sum(counts.values())
    sixth = sorted(counts.values(), reverse=True)[5]
    got = lr.approx_top_endpoints(spark, d).collect()
    assert len(got) <= 6
    for r in got:
        assert abs(r["count"] - counts[r.endpoint]) <= 0.001 * n
        assert counts[r.endpoint] >= sixth - 0.002 * n
    names = {r.endpoint for r in got}
    for e, c in counts.items():
        if c > sixth + 0.002 * n:
            assert e in names


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [lr.top_clients, lr.top_endpoints, lr.daily_traffic_summary, lr.top_clients_per_day,
     lr.response_size_quantiles, lr.server_traffic_summary, lr.approx_top_endpoints],
)
def test_plans_stay_in_the_jvm(spark, tables_dirs, job):
    plan = _plan(job(spark, tables_dirs["sf0.001"]))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, tables_dirs):
    plan = _plan(lr.top_clients(spark, tables_dirs["sf0.001"]))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan
    per_day = _plan(lr.top_clients_per_day(spark, tables_dirs["sf0.001"]))
    assert "WindowGroupLimit" in per_day


def test_distinct_estimate_is_exact_for_small_groups(spark):
    from pyspark.sql import functions as F

    from logsift.operators.sketches import approx_distinct

    rows = spark.range(0, 300 * 1000).select(
        (F.col("id") % 300).alias("g"),
        F.concat(F.lit("10."), F.sha1(F.col("id").cast("string")).substr(1, 12)).alias("ip"),
    )
    misses = (
        rows.groupBy("g")
        .agg(F.count_distinct("ip").alias("exact"), approx_distinct("ip").alias("est"))
        .where(F.col("exact") != F.col("est"))
        .count()
    )
    assert misses == 0
