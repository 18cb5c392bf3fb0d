"""Generated lines: the Spark parser agrees with a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.operators.lines import rejected_lines
from logsift.operators.parse import parse_requests
from logsift.schema import ACCESS_LINE_SCHEMA

MAX_LONG = 2**63 - 1
SHAPE = re.compile(r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def expected(value: str):
    t = value.split(" ")
    if len(t) < 10:
        return None

    def number(tok):
        if re.fullmatch(r"[0-9]+", tok, flags=re.ASCII) and int(tok) <= MAX_LONG:
            return int(tok)
        return None

    stamp = t[3][1:]
    date = None
    if SHAPE.fullmatch(stamp) and stamp[3:6].lower() in MONTHS:
        try:
            d = dt.datetime(int(stamp[7:11]), MONTHS.index(stamp[3:6].lower()) + 1, int(stamp[0:2]),
                            int(stamp[12:14]), int(stamp[15:17]), int(stamp[18:20]))
            date = d.date() if d.year >= 1 else None
        except ValueError:
            date = None
    return (t[0], date, t[5][1:], t[6], number(t[8]), number(t[9]))


pieces = st.sampled_from(
    ["10.0.0.1", "-", "[15/Jul/2009:14:58:59", "[31/Apr/2024:01:02:03", "[05/JAN/2024:00:00:00",
     "[5/Jan/2024:00:00:00", "-0700]", '"GET', '"', "/a b", "/x.js?v=2", 'HTTP/1.1"', "200", "007",
     "-5", "12\r", "99999999999999999999", "", "\t", "٣", "²", "日本", "[29/Feb/2024:23:59:59",
     "[29/Feb/2023:12:00:00", "[15/Jul/2009:24:00:00"]
)
line = st.lists(pieces, min_size=0, max_size=14).map(" ".join)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_parser_matches_rules(spark, values):
    ts = dt.datetime(2024, 3, 1)
    rows = [(i, "/var/log/web/s/a.log", i, v, ts) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ACCESS_LINE_SCHEMA)
    want = {i: expected(v) for i, v in enumerate(values)}
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = {
            r.line_id: (r.client_ip, r.timestamp, r.method, r.endpoint, r.status_code, r.response_size)
            for r in parse_requests(df).collect()
        }
        assert got == {i: w for i, w in want.items() if w is not None}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rejected = {r.line_id: r.token_count for r in rejected_lines(df).collect()}
    assert rejected == {i: len(v.split(" ")) for i, v in enumerate(values) if want[i] is None}
