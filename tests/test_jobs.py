"""Jobs that write: CSV export round trip, all-or-nothing loads, the stacked report,
streaming with a restart and incremental runs, on hand-built rows and the small tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logsift.operators import analytics as an
from logsift.operators.parse import parse_requests
from logsift.plans import incremental as inc
from logsift.plans.layout import access_lines, loaded_requests
from logsift.schema import ACCESS_LINE_SCHEMA
from logsift.streaming import log_stream as ls
from tests.conftest import assert_same_rows, rows_of_spark

T0 = dt.datetime(2024, 3, 5, 12, 0, 0)


def scratch(name):
    return tempfile.mkdtemp(prefix=f"logsift-{name}-")


def line(ip, day, path, status="200", size="100", method='"GET'):
    return f'{ip} - - [{day:02d}/Mar/2024:10:00:00 +0000] {method} {path} HTTP/1.1" {status} {size}'


def _csv_lines(spark, files):
    rows, rid = [], 0
    for name, text in files.items():
        for i, v in enumerate(text):
            rid += 1
            rows.append((rid, name, i + 1, v))
    return spark.createDataFrame(rows, "row_id bigint, csv_file string, line_no bigint, value string")


HEADER = "client_ip,timestamp,method,endpoint,status_code,response_size"


def test_streaming_with_restart_matches_batch(spark):
    rows = []
    for i in range(60):
        ip = f"10.0.0.{i % 5}"
        v = line(ip, 1 + i % 6, f"/p{i % 4}", status="404" if i % 3 == 0 else "200", size=str(i))
        rows.append((i, "/var/log/web/s1/a.log", i, v, T0 + dt.timedelta(hours=i)))
    rows.append((5, "/var/log/web/s1/a.log", 5, rows[5][3], rows[5][4]))  # a re-delivered copy
    rows.append((999, "/var/log/web/s1/a.log", 999, "short line", T0))
    df = spark.createDataFrame(rows, ACCESS_LINE_SCHEMA)
    work = scratch("stream")
    source = os.path.join(work, "src")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    top_out, top_ckpt = os.path.join(work, "top"), os.path.join(work, "topckpt")
    halves = [df.where(F.col("line_id") < 30), df.where(F.col("line_id") >= 30)]
    for half in halves:
        half.repartition(3).write.mode("append").parquet(source)
        stream = ls.read_line_stream(spark, source, max_files_per_trigger=1)
        ls.run_to_end(ls.start_ingest(stream, out, ckpt))
        ls.run_to_end(ls.start_top_clients(ls.read_line_stream(spark, source), top_out, top_ckpt))
    got = rows_of_spark(spark.read.parquet(os.path.join(out, "requests")).select(
        "line_id", "client_ip", "timestamp", "method", "endpoint", "status_code", "response_size"))
    want = rows_of_spark(parse_requests(df))
    assert_same_rows(got, want)
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1
    top = rows_of_spark(ls.read_latest_snapshot(spark, top_out).orderBy(F.col("count").desc(), "client_ip"))
    assert top == rows_of_spark(an.top_clients(parse_requests(df)))


def test_streaming_daily_traffic_lateness(spark):
    day = dt.datetime(2024, 3, 5)
    rows = [
        (1, "f", 1, line("1.1.1.1", 5, "/"), day + dt.timedelta(days=3, hours=23)),
        (2, "f", 2, line("1.1.1.1", 5, "/"), day + dt.timedelta(days=4)),
        (3, "f", 3, line("1.1.1.1", 6, "/", size="-"), day + dt.timedelta(days=1)),
    ]
    work = scratch("daily")
    spark.createDataFrame(rows, ACCESS_LINE_SCHEMA).write.parquet(os.path.join(work, "src"))
    q = ls.start_daily_traffic(ls.read_line_stream(spark, os.path.join(work, "src")), os.path.join(work, "out"), os.path.join(work, "ck"))
    ls.run_to_end(q)
    got = {r.timestamp: (r.requests, r.total_bytes, r.late_requests) for r in ls.read_daily_traffic(spark, os.path.join(work, "out")).collect()}
    assert got == {dt.date(2024, 3, 5): (1, 100, 1), dt.date(2024, 3, 6): (1, None, 0)}
    closed = ls.read_closed_dates(spark, os.path.join(work, "out")).collect()
    assert [r.timestamp for r in closed] == [dt.date(2024, 3, 5)]


def test_incremental_runs_equal_full_summary_and_failed_run_changes_nothing(spark, tables_dirs):
    d = tables_dirs["odd"]
    lines = access_lines(spark, d)
    state = os.path.join(scratch("inc"), "state")
    cut = lines.agg(F.percentile_approx("shipped_at", 0.5)).first()[0]
    inc.run_incremental_daily_traffic(spark, lines.where(F.col("shipped_at") <= F.lit(cut)), state)
    before = rows_of_spark(inc.read_summary(spark, state))
    broken = lines.withColumn("value", F.when(F.col("line_id") % 2 == 0, F.raise_error(F.lit("disk gone"))).otherwise(F.col("value")))
    with pytest.raises(Exception):
        inc.run_incremental_daily_traffic(spark, broken, state)
    assert_same_rows(rows_of_spark(inc.read_summary(spark, state)), before)
    inc.run_incremental_daily_traffic(spark, lines, state)
    inc.run_incremental_daily_traffic(spark, lines, state)
    want = rows_of_spark(an.daily_traffic_summary(parse_requests(lines)))
    assert_same_rows(rows_of_spark(inc.read_summary(spark, state)), want)


def test_loaded_table_reads(spark, tables_dirs):
    assert loaded_requests(spark, tables_dirs["sf0.001"]).count() > 0


def test_incremental_summary_counts_lines_that_land_late(spark, tmp_path):
    """Made-up lines: one lands two days behind the newest processed line, one is delivered again."""
    from logsift.plans.incremental import run_incremental_daily_traffic

    def line(number, day):
        value = f'10.0.0.{number} - - [0{day}/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 5'
        return number, "a.log", number, value, dt.datetime(2024, 3, day, 10, 1)

    schema = "line_id long, log_file string, line_no long, value string, shipped_at timestamp"
    state = str(tmp_path / "state")
    run_incremental_daily_traffic(spark, spark.createDataFrame([line(1, 1), line(2, 4)], schema), state)
    later = spark.createDataFrame([line(1, 1), line(2, 4), line(2, 4), line(3, 2)], schema)
    rows = run_incremental_daily_traffic(spark, later, state).orderBy("timestamp").collect()
    assert [(r["timestamp"].day, r["requests"], r["distinct_clients"]) for r in rows] == [(1, 1, 1), (2, 1, 1), (4, 1, 1)]


def test_distinct_client_estimates_count_an_empty_client(spark):
    from logsift.operators.sketches import approx_distinct_clients

    requests = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "client_ip string")
    assert approx_distinct_clients(requests).first()[0] == 3
