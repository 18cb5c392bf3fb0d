"""Answers about visits to web shops stated a second way, as DuckDB SQL over the input tables.

As in `report_sql`, each constant is one SELECT; the test-suite compares it with the Spark job.
"""

from __future__ import annotations

from logsift.plans.report_sql import TIMED_REQUESTS

# Every request of visit_lines with a readable time `s`, and its server.
_VISITS = TIMED_REQUESTS.replace("access_lines", "visit_lines") + r"""
, visits AS (SELECT *, string_split(log_file, '/')[-2] AS server FROM timed)
"""

# The earliest next step never makes a later one harder to reach.
FUNNEL_PER_SHOP = _VISITS + r"""
, pages AS (SELECT DISTINCT server, client_ip, s, split_part(endpoint, '?', 1) AS page FROM visits)
, one AS (SELECT server, client_ip, s AS t1 FROM pages WHERE starts_with(page, '/products/'))
, two AS (SELECT server, client_ip, t1, min(s) AS t2 FROM one JOIN pages USING (server, client_ip) WHERE page = '/cart' AND s > t1 GROUP BY ALL)
, three AS (SELECT server, client_ip, t1, min(s) AS t3 FROM two JOIN pages USING (server, client_ip) WHERE page = '/checkout' AND s > t2 GROUP BY ALL)
, four AS (SELECT server, client_ip, t1, min(s) AS t4 FROM three JOIN pages USING (server, client_ip) WHERE page = '/checkout/done' AND s > t3 GROUP BY ALL)
, reached AS (
  SELECT server, 1 AS step, client_ip FROM one
  UNION ALL SELECT server, 2, client_ip FROM two WHERE t2 - t1 <= 3600
  UNION ALL SELECT server, 3, client_ip FROM three WHERE t3 - t1 <= 3600
  UNION ALL SELECT server, 4, client_ip FROM four WHERE t4 - t1 <= 3600
)
SELECT server, CAST(step AS INT) AS step, count(DISTINCT client_ip) AS clients
FROM (SELECT DISTINCT server FROM visits) CROSS JOIN range(1, 5) steps(step) LEFT JOIN reached USING (server, step)
GROUP BY ALL
"""

UNUSUAL_ERRORS = _VISITS + r"""
, slots AS (SELECT server, s // 300 AS slot, count(*) AS requests, count(*) FILTER (status_code BETWEEN 500 AND 599) AS errors FROM visits GROUP BY ALL)
, usual AS (SELECT *, median(errors) OVER (PARTITION BY server, slot // 12 % 168) AS m FROM slots)
, spread AS (SELECT *, median(abs(errors - m)) OVER (PARTITION BY server, slot // 12 % 168) AS d FROM usual)
, disturbed AS (
  SELECT *, slot - row_number() OVER (PARTITION BY server ORDER BY slot) AS run FROM spread WHERE errors >= 5 AND errors > m + 5 * d
)
SELECT server, CAST(make_timestamp(min(slot) * 300000000) AS TIMESTAMP) AS episode_start,
       CAST(make_timestamp((max(slot) + 1) * 300000000) AS TIMESTAMP) AS episode_end,
       CAST(sum(errors) AS BIGINT) AS server_errors, CAST(sum(requests) AS BIGINT) AS requests
FROM disturbed GROUP BY server, run
"""

SUCCESS_BEFORE_ERRORS = _VISITS + r"""
, history AS (
  SELECT *, max(CASE WHEN status_code BETWEEN 200 AND 399 THEN s END)
              OVER (PARTITION BY server, endpoint ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS worked
  FROM visits
)
SELECT line_id, server, endpoint, CAST(make_timestamp(s * 1000000) AS TIMESTAMP) AS failed_at,
       CAST(make_timestamp(worked * 1000000) AS TIMESTAMP) AS last_success_at, s - worked AS seconds_since_success
FROM history WHERE status_code BETWEEN 500 AND 599
"""

MOST_OPEN_SESSIONS = _VISITS + r"""
, marked AS (
  SELECT *, coalesce(s - lag(s) OVER w > 1800, true) AS starts FROM visits WINDOW w AS (PARTITION BY server, client_ip ORDER BY s, line_id)
)
, numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY server, client_ip ORDER BY s, line_id ROWS UNBOUNDED PRECEDING) AS k FROM marked)
, sessions AS (SELECT server, client_ip, k, min(s) AS a, max(s) AS b FROM numbered GROUP BY ALL)
, opened AS (
  SELECT one.server, one.a, count(*) AS n
  FROM (SELECT DISTINCT server, a FROM sessions) one JOIN sessions other ON one.server = other.server AND one.a BETWEEN other.a AND other.b
  GROUP BY ALL
)
SELECT server, (SELECT count(*) FROM sessions WHERE sessions.server = opened.server) AS sessions, n AS peak_sessions,
       CAST(make_timestamp(a * 1000000) AS TIMESTAMP) AS peak_at
FROM opened QUALIFY row_number() OVER (PARTITION BY server ORDER BY n DESC, a) = 1
"""

ON_TIME_SESSIONS = _VISITS + r"""
, shipped AS (SELECT DISTINCT line_id, shipped_at FROM visit_lines)
, ev AS (SELECT client_ip, s, line_id, response_size FROM visits JOIN shipped USING (line_id) WHERE epoch_us(shipped_at) - s * 1000000 <= 3600000000)
, marked AS (SELECT *, coalesce(s - lag(s) OVER w > 1800, true) AS starts FROM ev WINDOW w AS (PARTITION BY client_ip ORDER BY s, line_id))
, numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client_ip ORDER BY s, line_id ROWS UNBOUNDED PRECEDING) AS k FROM marked)
SELECT client_ip, CAST(make_timestamp(min(s) * 1000000) AS TIMESTAMP) AS session_start, CAST(make_timestamp(max(s) * 1000000) AS TIMESTAMP) AS session_end,
       count(*) AS requests, CAST(sum(response_size) AS BIGINT) AS total_bytes
FROM numbered GROUP BY client_ip, k
"""
