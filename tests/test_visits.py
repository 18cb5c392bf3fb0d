"""Reports on visits, pages and addresses: against SQL on the given tables, and against plain code on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import random
from collections import Counter, defaultdict
from ipaddress import ip_address, ip_network

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.operators import addresses, funnel, outages, pages
from logsift.plans import log_reports as lr
from logsift.plans import visit_sql as sql
from logsift.plans.incremental import compact_incremental_state, read_summary, run_incremental_daily_traffic
from logsift.plans.layout import access_lines
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (lr.conversion_funnel, sql.FUNNEL_PER_SHOP),
    (lr.error_episodes, sql.UNUSUAL_ERRORS),
    (lr.last_success_before_error, sql.SUCCESS_BEFORE_ERRORS),
    (lr.peak_open_sessions, sql.MOST_OPEN_SESSIONS),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_visit_report_matches_sql(spark, tables_dirs, scale, job, statement):
    want = rows_of_duck(duck(tables_dirs[scale]), statement)
    assert_same_rows(rows_of_spark(job(spark, tables_dirs[scale])), want)
    assert want


def test_funnel_steps_count_in_order_only(spark):
    visits = {
        "whole": [(0, "/products/1"), (5, "/products/2"), (9, "/cart?x"), (9, "/checkout"), (20, "/checkout"), (3605, "/checkout/done")],
        "too late": [(0, "/products/1"), (9, "/cart"), (20, "/checkout"), (3601, "/checkout/done")],
        "same second": [(7, "/products/1"), (7, "/cart")],
        "out of order": [(1, "/cart"), (2, "/products/1"), (3, "/checkout"), (4, "/cart")],
        "elsewhere": [(1, "/Products/1"), (None, "/products/1")],
    }
    rows = [("shop", client, second, page) for client, steps in visits.items() for second, page in steps] + [("quiet", "x", 1, "/"), ("silent", "x", None, "/")]
    requests = spark.createDataFrame(rows, "server string, client_ip string, second long, endpoint string")
    got = {(r.server, r.step): r.clients for r in funnel.conversion_funnel(requests, funnel.shop_steps()).collect()}
    assert got == {("shop", 1): 4, ("shop", 2): 3, ("shop", 3): 2, ("shop", 4): 1, **{("quiet", k): 0 for k in range(1, 5)}}


def test_planted_outage_is_one_episode(spark):
    week = 7 * 86400
    rows = [("web", k * week + slot * 300, 200) for k in range(8) for slot in range(24) for _ in range(3)]
    rows += [("web", k * week + 60, 503) for k in range(8)] + [("web", 3 * week + 300 * slot + 1, 500) for slot in (10, 11, 12, 20) for _ in range(7)]
    found = outages.error_episodes(spark.createDataFrame(rows, "server string, second long, status_code long")).collect()
    assert {(r.episode_start.timestamp() - 3 * week, r.episode_end.timestamp() - 3 * week, r.server_errors, r.requests) for r in found} == {
        (3000.0, 3900.0, 21, 30), (6000.0, 6300.0, 7, 10)
    }


def test_last_success_ignores_the_same_second_and_finds_old_ones(spark):
    rows = [(1, 100, 200), (2, 100, 500), (3, 101, 502), (4, 90_000, 304), (5, 90_000, 500), (6, 200_000, 500), (7, 200_000, 500), (8, None, 500), (9, 101, 404)]
    requests = spark.createDataFrame([(*r, "web", "/x") for r in rows], "line_id long, second long, status_code long, server string, endpoint string")
    got = {r.line_id: r.seconds_since_success for r in outages.last_success_before_error(requests).collect()}
    assert got == {2: None, 3: 1, 5: 89_900, 6: 110_000, 7: 110_000}


def test_page_importance_equals_a_dense_solution(spark, tmp_path):
    draws = random.Random(9)
    moves = {(f"/{draws.randrange(30)}", f"/{draws.randrange(40)}"): draws.randint(1, 50) for _ in range(120)} | {(None, "/0"): 9, ("/a", "/a"): 7}
    got = pages.page_importance(spark.createDataFrame([(*k, n) for k, n in moves.items()], "from_endpoint string, to_endpoint string, requests long"), str(tmp_path / "a"))
    got = {r.endpoint: r.importance for r in got.collect()}
    moves = {k: n for k, n in moves.items() if k[0] and k[0] != k[1]}
    names = sorted({p for k in moves for p in k})
    weights = np.array([[moves.get((q, p), 0) for q in names] for p in names], float)
    sums = weights.sum(0)
    spread = np.where(sums > 0, weights / np.where(sums > 0, sums, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * spread, np.full(len(names), 0.15 / len(names)))
    assert set(got) == set(names) and all(got[p] == pytest.approx(w, rel=1e-3) for p, w in zip(names, want, strict=True))
    none = spark.createDataFrame([], "from_endpoint string, to_endpoint string, requests long")
    assert pages.page_importance(none, str(tmp_path / "b")).count() == 0


def plain_templates(endpoints: dict[str, int]) -> dict[str, str]:
    parts = {e: e.split("?")[0].split("/") for e in endpoints}
    made = {e: p[:1] for e, p in parts.items()}
    for depth in range(1, max(map(len, parts.values()))):
        groups = defaultdict(Counter)
        for e, p in parts.items():
            if len(p) > depth:
                groups[tuple(made[e])][p[depth]] += endpoints[e]
        for e, p in parts.items():
            if len(p) > depth:
                counts = groups[tuple(made[e])]
                rare = len(counts) > 50 and 100 * counts[p[depth]] < sum(counts.values())
                made[e] = [*made[e], "*" if rare else p[depth]]
    return {e: "/".join(m) for e, m in made.items()}


def test_endpoint_templates_equal_plain_code(spark, tmp_path):
    draws = random.Random(10)
    endpoints = [f"/products/{draws.randrange(300)}/{draws.choice(['', 'photos', 'reviews?p=1'])}" for _ in range(900)] + ["/products/top"] * 200
    endpoints += [f"/{draws.randrange(20)}/x//y" for _ in range(50)] + ["", "/", "*", "/products/*/photos", "/products?x=/a/b"]
    requests = spark.createDataFrame([(e,) for e in endpoints], "endpoint string")
    templated = pages.template_endpoints(requests, str(tmp_path))
    want = plain_templates(Counter(endpoints))
    assert {r.endpoint: r.template for r in templated.collect()} == want
    totals = {r.template: (r.requests, r.endpoints) for r in pages.endpoint_templates(templated).collect()}
    assert totals["/products/*/photos"][0] > 200 and sum(n for n, _ in totals.values()) == len(endpoints)


def test_address_ranges_equal_plain_code(spark, tmp_path):
    draws = random.Random(11)
    clients = [f"10.{draws.randrange(3)}.{draws.randrange(40)}.{draws.randrange(250)}" for _ in range(900)] + ["192.0.2.7"] * 30 + ["::ffff:192.0.2.7"] * 5
    clients += [f"2001:DB8:{draws.randrange(3):x}:0:{draws.randrange(9)}::1" for _ in range(60)] + ["2001:db8::1"] * 20
    junk = ["-", "", "1.2.3", "01.2.3.4", "256.1.1.1", "fe80::1%eth0", "host"] * 20
    got = addresses.busiest_address_ranges(spark.createDataFrame([(c,) for c in clients + junk], "client_ip string"), str(tmp_path / "a")).collect()
    hosts = [getattr(a, "ipv4_mapped", None) or a for a in map(ip_address, clients)]
    open_hosts, want = set(range(len(hosts))), set()
    for level in range(4):
        members = defaultdict(list)
        for k, host in enumerate(hosts):
            members[ip_network(f"{host}/{addresses.RANGES[host.version][level]}", strict=False)].append(k)
        for network, inside in members.items():
            left = [k for k in inside if k in open_hosts]
            if left and 100 * len(left) >= len(hosts):
                want.add((str(network), len(inside), len(left)))
                open_hosts -= set(inside)
    assert {tuple(r) for r in got} == want and len(want) > 5
    assert addresses.busiest_address_ranges(spark.createDataFrame([("-",)], "client_ip string"), str(tmp_path / "b")).count() == 0


def test_address_ranges_read_the_requests_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    requests = spark.createDataFrame([("10.1.2.3",)] * 50 + [("10.1.9.9",)] * 50, "client_ip string").mapInArrow(counted, "client_ip string")
    got = addresses.busiest_address_ranges(requests, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {("10.1.2.3/32", 50, 50), ("10.1.9.9/32", 50, 50)}
    assert reads.value == 100


def test_merged_state_gives_the_same_summaries(spark, tables_dirs, tmp_path, monkeypatch):
    lines, state = access_lines(spark, tables_dirs["sf0.001"]), str(tmp_path)
    cuts = lines.agg(F.percentile_approx("shipped_at", [0.4, 0.8])).first()[0]
    for cut in cuts:
        run_incremental_daily_traffic(spark, lines.where(F.col("shipped_at") <= F.lit(cut)), state)
    before = rows_of_spark(read_summary(spark, state))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr("logsift.plans.incremental._commit", stop)
        with pytest.raises(KeyboardInterrupt):
            compact_incremental_state(spark, state)
    assert_same_rows(rows_of_spark(read_summary(spark, state)), before)
    for _ in range(2):
        assert_same_rows(rows_of_spark(compact_incremental_state(spark, state)), before)
    assert len(os.listdir(os.path.join(state, "summary"))) == 4  # two runs, a stopped and a whole merge
    whole = rows_of_spark(lr.daily_traffic_summary(spark, tables_dirs["sf0.001"]))
    assert_same_rows(rows_of_spark(run_incremental_daily_traffic(spark, lines, state)), whole)
