"""Hot keys: one client with a third of the rows, one line delivered hundreds of times."""

from __future__ import annotations

import datetime as dt

from logsift.operators import analytics as an
from logsift.operators.parse import parse_requests
from logsift.schema import ACCESS_LINE_SCHEMA


def test_hot_client_and_hot_copies(spark):
    ts = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(3000):
        ip = "203.0.113.50" if i % 3 == 0 else f"10.0.{i % 50}.{i % 7}"
        v = f'{ip} - - [0{1 + i % 9}/Mar/2024:00:00:00 +0000] "GET /p{i % 11} HTTP/1.1" {404 if i % 5 == 0 else 200} {i}'
        rows.append((i, f"/var/log/web/s{i % 3}/a.log", i, v, ts))
    hot_copy = rows[1]
    rows += [hot_copy] * 700  # one line re-delivered 700 times
    df = spark.createDataFrame(rows, ACCESS_LINE_SCHEMA).repartition(12)
    requests = parse_requests(df)
    assert requests.count() == 3000
    top = an.top_clients(requests).collect()
    assert top[0]["client_ip"] == "203.0.113.50" and top[0]["count"] == 1000
    per_day = an.top_clients_per_day(requests).collect()
    assert all(r["rank"] <= 10 for r in per_day)
    assert {r["timestamp"] for r in per_day if r["rank"] == 1 and r.client_ip == "203.0.113.50"}
    stats = an.response_size_stats(requests).first()
    assert stats.total_data == sum(range(3000))
    plan = requests.groupBy("client_ip").count()._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def _stamp(t: dt.datetime) -> str:
    return t.strftime("[%d/%b/%Y:%H:%M:%S") + " +0000]"
