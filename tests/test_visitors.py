"""Visitor reports on a small log made up for the test, with answers written by hand."""

from __future__ import annotations

import datetime as dt

from logsift.operators import visitors as vi
from logsift.operators.parse import parse_requests


def _line(second: str, status: int, end: str, client: str = "192.0.2.1", day: str = "01") -> str:
    return f'{client} - - [{day}/Mar/2024:10:{second} +0100] "GET /gone HTTP/1.1" {status} 5{end}'


LINES = [
    _line("00:50", 404, r' "HTTPS://Shop.example/a?b" "Bot \"x\" 1.0"'),
    _line("01:20", 404, ' "http://shop.example" "Bot \\"x\\" 1.0"\r'),
    _line("01:49", 200, ' "-" ""'),
    _line("01:50", 200, ""),  # common format
    _line("00:00", 404, ' "/local" "-"', client="192.0.2.2", day="05"),
]


def _log(spark):
    rows = [(k, "/logs/web1/a.log", k, value, dt.datetime(2024, 3, 6)) for k, value in enumerate(LINES)]
    return spark.createDataFrame([*rows, rows[0]], "line_id long, log_file string, line_no long, value string, shipped_at timestamp")


def test_visitor_reports(spark):
    log = _log(spark)
    agents = [tuple(r) for r in vi.top_user_agents(log).collect()]
    assert agents == [(r"Bot \"x\" 1.0", 2), ("", 1), ("-", 1)]
    assert [tuple(r) for r in vi.referring_sites(log).collect()] == [("shop.example", 2, 1)]
    links = {r.referrer: (r.requests, r.clients, r.last_day.day) for r in vi.broken_links(log).collect()}
    assert links == {"HTTPS://Shop.example/a?b": (1, 1, 1), "http://shop.example": (1, 1, 1), "/local": (1, 1, 5)}
    gaps = [tuple(r) for r in vi.missing_log_days(log).collect()]
    assert gaps == [("web1", dt.date(2024, 3, 2), dt.date(2024, 3, 4), 3)]


def test_peak_rate_ends_before_the_sixtieth_second(spark):
    rates = vi.client_peak_rates(parse_requests(_log(spark), with_second=True))
    peaks = {r.client_ip: (r.peak_requests, r.peak_start) for r in rates.withColumn("peak_start", rates.peak_start.cast("string")).collect()}
    assert peaks == {"192.0.2.1": (3, "2024-03-01 09:00:50"), "192.0.2.2": (1, "2024-03-05 09:00:00")}


def test_filters_on_the_second_do_not_split_lines_again(spark):
    requests = parse_requests(_log(spark), with_second=True, dedupe=False).where("second is not null and second > line_id")
    plan = requests._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_page_transitions(spark):
    # Requests made up for the test: a reload, a page just within and one just beyond 30 minutes, an asset, an unreadable time.
    rows = [(1, "a", "/x", 10), (2, "a", "/x", 10), (3, "a", "/y.css", 20), (4, "a", "/y", 1810), (5, "a", "/x", 3611), (6, "b", "/y", 11), (7, "b", "/x", None)]
    requests = spark.createDataFrame([(*r, "log", r[0]) for r in rows], "line_id long, client_ip string, endpoint string, second long, log_file string, line_no long")
    found = {(r.from_endpoint, r.to_endpoint): r.requests for r in vi.page_transitions(requests).collect()}
    assert found == {(None, "/x"): 2, ("/x", "/x"): 1, ("/x", "/y"): 1, (None, "/y"): 1}
