"""Positional parsing rules on hand-built lines, a small golden log and input failures."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from logsift.operators import analytics as an
from logsift.operators.lines import rejected_line_count, rejected_lines, tokenize_lines
from logsift.operators.parse import parse_requests
from logsift.schema import ACCESS_LINE_SCHEMA
from logsift.sources import read_access_lines, read_log_text

BASE = '10.0.0.1 - - [15/Jul/2009:14:58:59 -0700] "GET /index.html HTTP/1.1" 200 1234'


def lines_df(spark, values):
    ts = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = [(i + 1, "/var/log/web/s1/access.log", i + 1, v, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ACCESS_LINE_SCHEMA)


def parse_one(spark, value):
    rows = parse_requests(lines_df(spark, [value])).collect()
    return rows[0] if rows else None


def test_base_line(spark):
    r = parse_one(spark, BASE)
    assert (r.client_ip, r.timestamp, r.method, r.endpoint, r.status_code, r.response_size) == (
        "10.0.0.1", dt.date(2009, 7, 15), "GET", "/index.html", 200, 1234)


@pytest.mark.parametrize(
    "value",
    [
        BASE.rsplit(" ", 1)[0],  # size token removed: 9 tokens
        "",
        BASE.replace(" ", "\t"),
        "truncated line",
    ],
)
def test_short_lines_are_rejected(spark, value):
    assert parse_one(spark, value) is None


def test_removed_size_with_kept_space_parses_with_null_size(spark):
    r = parse_one(spark, BASE.rsplit(" ", 1)[0] + " ")
    assert r.response_size is None and r.status_code == 200


def test_combined_format_gives_same_row(spark):
    r = parse_one(spark, BASE + ' "-" "Mozilla/5.0 (X11; Linux)"')
    assert (r.endpoint, r.status_code, r.response_size) == ("/index.html", 200, 1234)


def test_doubled_space_shifts_fields(spark):
    r = parse_one(spark, BASE.replace("10.0.0.1 ", "10.0.0.1  ", 1))
    assert r.timestamp is None
    assert r.method == "0700]"
    assert r.endpoint == '"GET'
    assert r.status_code is None
    assert r.response_size == 200


def test_space_in_path_shifts_fields(spark):
    r = parse_one(spark, BASE.replace("/index.html", "/a b"))
    assert r.endpoint == "/a" and r.status_code is None and r.response_size == 200


@pytest.mark.parametrize(
    "size,expected",
    [("-", None), ("-5", None), ("+5", None), ("1.5", None), ("007", 7),
     ("3000000000", 3000000000), ("9223372036854775807", 9223372036854775807),
     ("9223372036854775808", None), ("12345678901234567890", None), ("²", None),
     ("٣", None), ("12\r", None), (" 12", None)],
)
def test_size_token(spark, size, expected):
    r = parse_one(spark, BASE.rsplit(" ", 1)[0] + " " + size)
    assert r.response_size == expected


@pytest.mark.parametrize(
    "stamp,expected",
    [
        ("[15/Jul/2009:23:58:59", dt.date(2009, 7, 15)),
        ("[15/JUL/2009:14:58:59", dt.date(2009, 7, 15)),
        ("[15/jul/2009:14:58:59", dt.date(2009, 7, 15)),
        ("[31/Feb/2009:14:58:59", None),
        ("[31/Apr/2024:14:58:59", None),
        ("[5/Jul/2009:14:58:59", None),
        ("[15/July/2009:14:58:59", None),
        ("[15/Jul/09:14:58:59", None),
        ("[2009-07-15T14:58:59", None),
        ("[15/Jul/2009:24:00:00", None),
        ("[15/Jul/2009:14:58:59]", None),
        ("[15/Jul/20091:14:58:59", None),
    ],
)
def test_date_token(spark, stamp, expected):
    r = parse_one(spark, BASE.replace("[15/Jul/2009:14:58:59", stamp))
    assert r.timestamp == expected


def test_date_ignores_offset_and_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        r = parse_one(spark, BASE.replace("14:58:59 -0700", "23:59:59 -1200"))
        assert r.timestamp == dt.date(2009, 7, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_first_character_dropped_whatever_it_is(spark):
    r = parse_one(spark, BASE.replace('"GET', "XPOST"))
    assert r.method == "POST"


def test_byte_order_mark_is_kept(spark):
    r = parse_one(spark, "﻿" + BASE)
    assert r.client_ip == "﻿10.0.0.1"


def test_copies_count_once_and_repeats_count_twice(spark):
    ts = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = [(1, "f", 1, BASE, ts), (1, "f", 1, BASE, ts), (2, "f", 2, BASE, ts)]
    df = spark.createDataFrame(rows, ACCESS_LINE_SCHEMA)
    assert parse_requests(df).count() == 2
    assert an.top_clients(parse_requests(df)).collect()[0]["count"] == 2


def test_tokens_rebuild_the_line(spark):
    values = ["", "   ", "a  b ", BASE]
    toks = tokenize_lines(lines_df(spark, values)).collect()
    by_line = {}
    for r in toks:
        by_line.setdefault(r.line_id, []).append((r.position, r.token))
    for i, v in enumerate(values):
        assert " ".join(t for _, t in sorted(by_line[i + 1])) == v
    assert len(by_line[2]) == 4


def test_rejected_and_valid_partition_the_lines(spark):
    values = ["", "one two", BASE, BASE + " extra", "x\ty"]
    df = lines_df(spark, values)
    rej = rejected_lines(df).collect()
    assert {r.line_id for r in rej} == {1, 2, 5}
    assert {r.line_id: r.token_count for r in rej} == {1: 1, 2: 2, 5: 1}
    assert parse_requests(df).count() + len(rej) == len(values)
    assert rejected_line_count(df).first()[0] == 3


# A made-up golden log: every line is invented for this test.
GOLDEN = """10.43.29.24 - - [01/Jan/2024:08:00:00 +0000] "GET / HTTP/1.1" 200 18432
10.43.29.24 - - [01/Jan/2024:08:01:00 +0000] "POST /login HTTP/1.1" 401 256
10.43.29.24 - - [02/Jan/2024:09:00:00 +0000] "POST /login HTTP/1.1" 403 256
10.43.29.24 - - [03/Jan/2024:09:30:00 +0000] "POST /login HTTP/1.1" 200 1024
10.43.29.24 - - [04/Jan/2024:10:00:00 +0000] "GET /admin HTTP/1.1" 403 512
10.43.29.24 - - [04/Jan/2024:10:00:05 +0000] "GET /img/a.png HTTP/1.1" 404 128
10.43.29.24 - - [04/Jan/2024:10:02:00 +0000] "GET /cart HTTP/1.1" 400 300
10.0.0.1 - - [04/Jan/2024:23:59:59 -0700] "GET /cart HTTP/1.1" 499 0
10.0.0.1 - - [05/Jan/2024:07:00:00 +0000] "GET / HTTP/1.1" 200 8192
10.0.0.2 - - [06/Jan/2024:12:00:00 +0000] "GET /app.js HTTP/1.1" 200 4096
10.0.0.3 - - [07/Jan/2024:13:00:00 +0000] "GET /help HTTP/1.1" 404 128
10.0.0.4 - - [08/Jan/2024:14:00:00 +0000] "GET /search HTTP/1.1" 500 640
10.0.0.5 - - [11/Jan/2024:15:00:00 +0000] "GET /site.css HTTP/1.1" 404 128
10.0.0.6 - - [11/Jan/2024:15:10:00 +0000] "GET /favicon.ico HTTP/1.1" 404 128
10.0.0.7 - - [11/Jan/2024:15:20:00 +0000] "DELETE /account HTTP/1.1" 405 64
10.0.0.8 - - [11/Jan/2024:15:30:00 +0000] "GET /img/b.jpg HTTP/1.1" 200 9000
10.0.0.9 - - [11/Jan/2024:15:40:00 +0000] "GET /about HTTP/1.1" 200 2570
truncated line"""


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    with open(os.path.join(folder, "access.log"), "w", encoding="utf-8") as f:
        f.write(GOLDEN + "\n")
    return read_log_text(spark, folder)


def test_golden_answers(spark, golden):
    requests = parse_requests(golden)
    assert rejected_line_count(golden).first()[0] == 1
    top = an.top_clients(requests).collect()
    assert top[0]["client_ip"] == "10.43.29.24" and top[0]["count"] == 7
    endpoints = an.top_endpoints(requests).collect()
    assert len(endpoints) == 6 and "/login" in {r.endpoint for r in endpoints}
    assert an.distinct_clients(requests).first()[0] == 10
    assert an.distinct_days(requests).first()[0] == 9
    stats = an.response_size_stats(requests).first()
    assert (stats.total_data, stats.max_data, stats.min_data) == (45854, 18432, 0)
    assert round(stats.avg_data, 2) == 2697.29
    by_day = an.client_errors_by_weekday(requests).collect()
    assert len(by_day) == 4
    assert {r.day_name: r["count"] for r in by_day}["Thursday"] == 7
    assert "Tuesday" in {r.day_name for r in by_day}
    assert [r.day_of_week for r in by_day] == sorted(r.day_of_week for r in by_day)
    peak = an.peak_error_weekday(an.client_errors_by_weekday(requests)).collect()
    assert [(p.day_name, p["count"]) for p in peak] == [("Thursday", 7)]


def test_weekday_null_group_sorts_first_and_loses_ties(spark):
    bad_date = BASE.replace("[15/Jul/2009", "[xx/Jul/2009").replace(" 200 ", " 404 ")
    wed = BASE.replace(" 200 ", " 404 ")  # 15 Jul 2009 was a Wednesday
    df = parse_requests(lines_df(spark, [bad_date, wed]))
    by_day = an.client_errors_by_weekday(df).collect()
    assert [(r.day_of_week, r.day_name) for r in by_day] == [(None, "Unknown"), (4, "Wednesday")]
    peak = an.peak_error_weekday(an.client_errors_by_weekday(df)).collect()
    assert peak[0].day_name == "Wednesday"
    only_null = parse_requests(lines_df(spark, [bad_date, bad_date]))
    assert an.peak_error_weekday(an.client_errors_by_weekday(only_null)).first().day_name == "Unknown"
    none = parse_requests(lines_df(spark, [BASE]))
    assert an.peak_error_weekday(an.client_errors_by_weekday(none)).count() == 0


def test_asset_filter_is_lower_case_suffix_only(spark):
    paths = ["/a.js", "/a.js?v=2", "/a.JPG", "/a.jpeg", "/a.gif", "/a.css", "/x.ico", "/p.png", "/b.jpg"]
    df = parse_requests(lines_df(spark, [BASE.replace("/index.html", p) for p in paths]))
    kept = {r.endpoint for r in an.exclude_static_assets(df).collect()}
    assert kept == {"/a.js?v=2", "/a.JPG", "/a.jpeg", "/a.gif"}
    no_files = {r.endpoint for r in an.top_endpoints_no_files(
        parse_requests(lines_df(spark, [BASE.replace("/index.html", p) for p in ["/", "/a.txt", "/v1/x", "/a.js?v=2", "/q?f=a.txt"]]))
    ).collect()}
    assert no_files == {"/", "/v1/x", "/q?f=a.txt"}


def test_missing_input_raises_not_found(spark):
    with pytest.raises(FileNotFoundError):
        read_access_lines(spark, "/nonexistent/logsift/lines.parquet")
    with pytest.raises(FileNotFoundError):
        read_log_text(spark, "/nonexistent/logsift/access.log")


def test_results_do_not_depend_on_partitioning(spark):
    df = lines_df(spark, [BASE.replace("10.0.0.1", f"10.0.0.{i % 7}") for i in range(200)])
    a = an.top_clients(parse_requests(df)).collect()
    b = an.top_clients(parse_requests(df.repartition(13))).collect()
    assert a == b


def test_dates_do_not_depend_on_parser_policy(spark):
    key = "spark.sql.legacy.timeParserPolicy"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "LEGACY")
        for stamp, want in [("[31/Apr/2024:01:02:03", None), ("[29/Feb/2023:00:00:00", None),
                            ("[29/Feb/2024:23:59:59", dt.date(2024, 2, 29)), ("[5/Jul/2009:14:58:59", None),
                            ("[15/jul/2009:14:58:60", None), ("[01/Jan/0000:00:00:00", None)]:
            assert parse_one(spark, BASE.replace("[15/Jul/2009:14:58:59", stamp)).timestamp == want
    finally:
        spark.conf.set(key, before)
