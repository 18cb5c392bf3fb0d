"""The report answers stated a second way, as DuckDB SQL over the input tables.

Each constant is one SELECT over views named like the input tables
(access_lines, log_files, csv_lines, loaded_requests). The test-suite runs
them in DuckDB and compares with the Spark jobs, so every positional parsing
rule is written out twice, independently. DuckDB lists are 1-based and its
dayofweek counts Sunday as 0.
"""

from __future__ import annotations

# Distinct lines, tokens and the typed request of every valid line.
_PARSED = r"""
WITH lines AS (
  SELECT DISTINCT line_id, log_file, line_no, value FROM access_lines
), tok AS (
  SELECT line_id, log_file, line_no, value, string_split(value, ' ') AS t FROM lines
), parsed AS (
  SELECT line_id, log_file, line_no,
    t[1] AS client_ip,
    CASE WHEN regexp_full_match(substr(t[4], 2),
                                '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(substr(t[4], 2), '%d/%b/%Y:%H:%M:%S') AS DATE) END AS "timestamp",
    substr(t[6], 2) AS method,
    t[7] AS endpoint,
    CASE WHEN regexp_full_match(t[9], '[0-9]+') THEN TRY_CAST(t[9] AS BIGINT) END AS status_code,
    CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS response_size,
    substr(t[4], 2) AS stamp
  FROM tok WHERE len(t) >= 10
), labelled AS (
  SELECT *, dayofweek("timestamp") + 1 AS day_of_week,
         coalesce(dayname("timestamp"), 'Unknown') AS day_name,
         (endpoint LIKE '%.jpg' OR endpoint LIKE '%.png' OR endpoint LIKE '%.css'
          OR endpoint LIKE '%.js' OR endpoint LIKE '%.ico') AS is_asset,
         coalesce(status_code BETWEEN 400 AND 499, false) AS is_4xx,
         coalesce(status_code BETWEEN 500 AND 599, false) AS is_5xx
  FROM parsed
)
"""

SCANNED_LOG_LINES = r"""
SELECT DISTINCT line_id, log_file, line_no, value FROM access_lines
"""

LOG_TOKENS = r"""
WITH lines AS (SELECT DISTINCT line_id, value FROM access_lines)
SELECT line_id, CAST(p - 1 AS INTEGER) AS position, string_split(value, ' ')[p] AS token
FROM lines, range(1, len(string_split(value, ' ')) + 1) r(p)
"""

VALID_LOG_LINES = r"""
SELECT DISTINCT line_id, value FROM access_lines WHERE len(string_split(value, ' ')) >= 10
"""

REJECTED_LOG_LINES = r"""
SELECT DISTINCT line_id, log_file, line_no, value,
       CAST(len(string_split(value, ' ')) AS INTEGER) AS token_count
FROM access_lines WHERE len(string_split(value, ' ')) < 10
"""

REJECTED_LINE_TOTAL = r"""
SELECT count(DISTINCT line_id) AS rejected_lines
FROM access_lines WHERE len(string_split(value, ' ')) < 10
"""

PARSED_REQUESTS = _PARSED + r"""
SELECT line_id, client_ip, "timestamp", method, endpoint, status_code, response_size FROM parsed
"""

NUMERIC_FIELDS = _PARSED + "SELECT line_id, status_code, response_size FROM parsed"

REQUEST_DATES = _PARSED + 'SELECT line_id, "timestamp" FROM parsed'

LOG_INPUT_COUNTS = r"""
WITH lines AS (SELECT DISTINCT line_id, value FROM access_lines)
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE len(string_split(value, ' ')) >= 10) AS valid_lines,
       count(*) FILTER (WHERE len(string_split(value, ' ')) < 10) AS rejected_lines
FROM lines
"""

PARSE_QUALITY = _PARSED + r"""
SELECT (SELECT count(*) FROM lines) AS total_lines,
       (SELECT count(*) FROM parsed) AS valid_lines,
       (SELECT count(*) FROM lines) - (SELECT count(*) FROM parsed) AS rejected_lines,
       (SELECT count(*) FROM parsed WHERE "timestamp" IS NULL) AS null_dates,
       (SELECT count(*) FROM parsed WHERE status_code IS NULL) AS null_status,
       (SELECT count(*) FROM parsed WHERE response_size IS NULL) AS null_sizes,
       (SELECT count(DISTINCT log_file) FROM lines) AS distinct_files
"""

REJECTS_PER_FILE = r"""
WITH lines AS (SELECT DISTINCT line_id, log_file, value FROM access_lines)
SELECT log_file, count(*) AS lines,
       count(*) FILTER (WHERE len(string_split(value, ' ')) < 10) AS rejected_lines,
       count(*) FILTER (WHERE value = '') AS blank_lines,
       CAST(count(*) FILTER (WHERE len(string_split(value, ' ')) < 10) AS DOUBLE) / count(*)
         AS reject_share
FROM lines GROUP BY log_file
"""

LOG_FILE_STATUS = r"""
WITH lines AS (SELECT DISTINCT line_id, log_file, value FROM access_lines),
per_file AS (
  SELECT log_file, count(*) AS lines,
         count(*) FILTER (WHERE len(string_split(value, ' ')) >= 10) AS valid_lines,
         count(*) FILTER (WHERE len(string_split(value, ' ')) < 10) AS rejected_lines,
         CAST(sum(strlen(value) + 1) AS BIGINT) AS received_bytes
  FROM lines GROUP BY log_file
)
SELECT coalesce(l.log_file, p.log_file) AS log_file,
       l.log_file IS NOT NULL AS listed,
       l.size_bytes,
       coalesce(p.lines, 0) AS lines,
       coalesce(p.valid_lines, 0) AS valid_lines,
       coalesce(p.rejected_lines, 0) AS rejected_lines,
       coalesce(p.received_bytes, 0) AS received_bytes,
       CASE WHEN l.log_file IS NULL THEN 'unlisted'
            WHEN coalesce(p.lines, 0) = 0 THEN 'empty'
            WHEN coalesce(p.valid_lines, 0) = 0 THEN 'no_valid_lines'
            ELSE 'ok' END AS status
FROM log_files l FULL OUTER JOIN per_file p ON l.log_file = p.log_file
"""

SERVER_TRAFFIC = _PARSED + r"""
, line_server AS (
  SELECT line_id, log_file, len(string_split(value, ' ')) >= 10 AS valid,
         CASE WHEN len(string_split(log_file, '/')) >= 2
              THEN string_split(log_file, '/')[len(string_split(log_file, '/')) - 1] END AS server
  FROM lines
)
SELECT s.server, count(*) AS lines,
       count(*) FILTER (WHERE NOT s.valid) AS rejected_lines,
       count(p.line_id) AS requests,
       count(DISTINCT p.client_ip) AS distinct_clients,
       CAST(sum(p.response_size) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE p.status_code BETWEEN 400 AND 499) AS client_errors
FROM line_server s LEFT JOIN parsed p ON s.line_id = p.line_id
GROUP BY s.server
"""

NON_ASSET_REQUESTS = _PARSED + r"""
SELECT line_id, client_ip, "timestamp", method, endpoint, status_code, response_size
FROM labelled WHERE NOT is_asset
"""

CLIENT_ERROR_REQUESTS = _PARSED + r"""
SELECT line_id, client_ip, "timestamp", method, endpoint, status_code, response_size
FROM labelled WHERE is_4xx
"""

WEEKDAY_OF_REQUESTS = _PARSED + r"""
SELECT line_id, "timestamp", CAST(day_of_week AS INTEGER) AS day_of_week, day_name FROM labelled
"""

DISTINCT_CLIENT_COUNT = _PARSED + "SELECT count(DISTINCT client_ip) AS distinct_clients FROM parsed"

DISTINCT_DAY_COUNT = _PARSED + r"""
SELECT count(DISTINCT "timestamp") + max(CASE WHEN "timestamp" IS NULL THEN 1 ELSE 0 END)
       AS distinct_days
FROM parsed
"""

SIZE_STATISTICS = _PARSED + r"""
SELECT CAST(sum(response_size) AS BIGINT) AS total_data, max(response_size) AS max_data,
       min(response_size) AS min_data, avg(response_size) AS avg_data
FROM parsed
"""

SIZES_DESCENDING = _PARSED + r"""
SELECT response_size FROM parsed ORDER BY response_size DESC NULLS LAST
"""

TWENTY_LARGEST_SIZES = _PARSED + r"""
SELECT response_size FROM parsed ORDER BY response_size DESC NULLS LAST LIMIT 20
"""

ERRORS_PER_WEEKDAY = _PARSED + r"""
SELECT CAST(day_of_week AS INTEGER) AS day_of_week, day_name, count(*) AS "count"
FROM labelled WHERE is_4xx GROUP BY 1, 2 ORDER BY 1 ASC NULLS FIRST
"""

PEAK_ERROR_DAY = _PARSED + r"""
SELECT CAST(day_of_week AS INTEGER) AS day_of_week, day_name, count(*) AS "count"
FROM labelled WHERE is_4xx GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC NULLS LAST LIMIT 1
"""

ERRORS_PER_WEEKDAY_AND_STATUS = _PARSED + r"""
SELECT CAST(day_of_week AS INTEGER) AS day_of_week, day_name, status_code, count(*) AS "count"
FROM labelled WHERE is_4xx GROUP BY 1, 2, 3
"""

TRAFFIC_PER_WEEKDAY = _PARSED + r"""
SELECT CAST(day_of_week AS INTEGER) AS day_of_week, day_name, count(*) AS requests,
       count(*) FILTER (WHERE is_4xx) AS client_errors
FROM labelled GROUP BY 1, 2 ORDER BY 1 ASC NULLS FIRST
"""

TRAFFIC_PER_DAY = _PARSED + r"""
SELECT "timestamp", count(*) AS requests, count(DISTINCT client_ip) AS distinct_clients,
       CAST(sum(response_size) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE is_4xx) AS client_errors,
       count(*) FILTER (WHERE is_5xx) AS server_errors
FROM labelled GROUP BY 1
"""

REQUESTS_PER_HOUR = _PARSED + r"""
SELECT "timestamp", CAST(substr(stamp, 13, 2) AS INTEGER) AS hour, count(*) AS requests,
       CAST(sum(response_size) AS BIGINT) AS total_bytes
FROM parsed WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

SIZE_STATISTICS_PER_STATUS = _PARSED + r"""
SELECT status_code, count(*) AS requests, CAST(sum(response_size) AS BIGINT) AS total_data,
       max(response_size) AS max_data, min(response_size) AS min_data,
       avg(response_size) AS avg_data
FROM parsed GROUP BY 1
"""

SIZE_STATISTICS_PER_DAY = _PARSED + r"""
SELECT "timestamp", CAST(sum(response_size) AS BIGINT) AS total_data,
       max(response_size) AS max_data, min(response_size) AS min_data,
       avg(response_size) AS avg_data
FROM parsed GROUP BY 1
"""

ASSET_SHARE = _PARSED + r"""
SELECT b.is_asset, count(l.line_id) AS requests,
       CAST(coalesce(sum(l.response_size), 0) AS BIGINT) AS total_bytes
FROM (VALUES (true), (false)) b(is_asset) LEFT JOIN labelled l ON l.is_asset = b.is_asset
GROUP BY b.is_asset
"""

REQUESTS_PER_STATUS = _PARSED + r"""
SELECT status_code, count(*) AS requests, CAST(sum(response_size) AS BIGINT) AS total_bytes
FROM parsed GROUP BY 1
"""

REQUESTS_PER_METHOD = _PARSED + r"""
SELECT method, count(*) AS requests, count(*) FILTER (WHERE is_4xx) AS client_errors
FROM labelled GROUP BY 1
"""

CLIENT_SPANS = _PARSED + r"""
SELECT client_ip, count(*) AS requests, min("timestamp") AS first_day,
       max("timestamp") AS last_day, count(DISTINCT "timestamp") AS active_days,
       count(*) FILTER (WHERE is_4xx) AS client_errors
FROM labelled GROUP BY 1
"""

BUSIEST_CLIENTS = _PARSED + r"""
SELECT client_ip, count(*) AS "count" FROM parsed
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
"""

BUSIEST_ENDPOINTS = _PARSED + r"""
SELECT endpoint, count(*) AS "count" FROM labelled WHERE NOT is_asset
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 6
"""

BUSIEST_NON_FILE_ENDPOINTS = _PARSED + r"""
SELECT endpoint, count(*) AS "count" FROM parsed
WHERE NOT regexp_matches(endpoint, '^[^?#]*[.][A-Za-z0-9]+([?#]|$)')
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 6
"""

CLIENTS_BY_BYTES = _PARSED + r"""
SELECT client_ip, CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes,
       count(*) AS requests
FROM parsed GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
"""

ERROR_ENDPOINTS = _PARSED + r"""
SELECT endpoint, count(*) AS "count" FROM labelled WHERE is_4xx
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
"""

ERROR_CLIENTS = _PARSED + r"""
SELECT client_ip, count(*) AS "count" FROM labelled WHERE is_4xx
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
"""

BUSIEST_CLIENTS_PER_DAY = _PARSED + r"""
, counts AS (
  SELECT "timestamp", client_ip, count(*) AS "count" FROM parsed
  WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY "timestamp"
                                    ORDER BY "count" DESC, client_ip ASC) AS INTEGER) AS "rank"
  FROM counts
)
SELECT "timestamp", "rank", client_ip, "count" FROM ranked WHERE "rank" <= 10
"""

BUSIEST_ENDPOINTS_PER_DAY = _PARSED + r"""
, counts AS (
  SELECT "timestamp", endpoint, count(*) AS "count" FROM labelled
  WHERE "timestamp" IS NOT NULL AND NOT is_asset GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY "timestamp"
                                    ORDER BY "count" DESC, endpoint ASC) AS INTEGER) AS "rank"
  FROM counts
)
SELECT "timestamp", "rank", endpoint, "count" FROM ranked WHERE "rank" <= 6
"""

BUSIEST_CLIENTS_PER_SERVER = _PARSED + r"""
, counts AS (
  SELECT CASE WHEN len(string_split(log_file, '/')) >= 2
              THEN string_split(log_file, '/')[len(string_split(log_file, '/')) - 1] END AS server,
         client_ip, count(*) AS "count"
  FROM parsed GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY server
                                    ORDER BY "count" DESC, client_ip ASC) AS INTEGER) AS "rank"
  FROM counts
)
SELECT server, "rank", client_ip, "count" FROM ranked WHERE "rank" <= 10
"""

EXACT_SIZE_QUANTILES = _PARSED + r"""
, sizes AS (SELECT response_size AS v FROM parsed WHERE response_size IS NOT NULL),
n AS (SELECT count(*) AS n FROM sizes),
ordered AS (SELECT v, row_number() OVER (ORDER BY v) AS pos FROM sizes)
SELECT n.n,
  (SELECT v FROM ordered WHERE pos = CAST(ceil(n.n * 0.5) AS BIGINT)) AS p50,
  (SELECT v FROM ordered WHERE pos = CAST(ceil(n.n * 0.9) AS BIGINT)) AS p90,
  (SELECT v FROM ordered WHERE pos = CAST(ceil(n.n * 0.99) AS BIGINT)) AS p99
FROM n
"""

LOADED_TABLE_PER_DAY = r"""
SELECT "timestamp", count(*) AS requests, count(DISTINCT client_ip) AS distinct_clients,
       CAST(sum(response_size) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors
FROM loaded_requests GROUP BY 1
"""

ENDPOINT_ERROR_SHARES = _PARSED + r"""
SELECT endpoint, count(*) AS requests,
       count(*) FILTER (WHERE is_4xx) AS client_errors,
       count(*) FILTER (WHERE is_5xx) AS server_errors,
       CAST(count(*) FILTER (WHERE is_4xx OR is_5xx) AS DOUBLE) / count(*) AS error_share
FROM labelled GROUP BY 1 HAVING count(*) >= 20
"""

STATUS_CLASSES_PER_DAY = _PARSED + r"""
SELECT "timestamp", count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS status_2xx,
       count(*) FILTER (WHERE status_code BETWEEN 300 AND 399) AS status_3xx,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS status_4xx,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS status_5xx,
       count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 599) AS status_other
FROM parsed GROUP BY 1
"""


def _stacked_report(source_cte: str, with_rejected: bool) -> str:
    """The stacked report over a CTE named req (client_ip, timestamp, endpoint,
    status_code, response_size, is_asset, is_4xx, day_of_week, day_name)."""
    rejected = r"""
UNION ALL
SELECT 'rejected_line_count', 1, NULL, CAST(count(*) AS DOUBLE)
FROM (SELECT DISTINCT line_id FROM access_lines WHERE len(string_split(value, ' ')) < 10)
""" if with_rejected else ""
    return source_cte + r"""
, tc AS (SELECT client_ip, count(*) AS c FROM req GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10)
, te AS (SELECT endpoint, count(*) AS c FROM req WHERE NOT is_asset GROUP BY 1
         ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 6)
, ew AS (SELECT day_of_week, day_name, count(*) AS c FROM req WHERE is_4xx GROUP BY 1, 2)
, lr AS (SELECT response_size FROM req ORDER BY 1 DESC NULLS LAST LIMIT 20)
, st AS (SELECT CAST(sum(response_size) AS BIGINT) AS t, max(response_size) AS mx,
                min(response_size) AS mn, avg(response_size) AS av FROM req)
SELECT 'top_clients' AS section,
       CAST(row_number() OVER (ORDER BY c DESC, client_ip ASC NULLS LAST) AS INTEGER) AS "rank",
       client_ip AS item, CAST(c AS DOUBLE) AS value FROM tc
UNION ALL
SELECT 'top_endpoints', CAST(row_number() OVER (ORDER BY c DESC, endpoint ASC NULLS LAST) AS INTEGER),
       endpoint, CAST(c AS DOUBLE) FROM te
UNION ALL
SELECT 'distinct_clients', 1, NULL,
       CAST(count(DISTINCT client_ip) + max(CASE WHEN client_ip IS NULL THEN 1 ELSE 0 END) AS DOUBLE)
FROM req
UNION ALL
SELECT 'distinct_days', 1, NULL,
       CAST(count(DISTINCT "timestamp") + max(CASE WHEN "timestamp" IS NULL THEN 1 ELSE 0 END) AS DOUBLE)
FROM req""" + rejected + r"""
UNION ALL SELECT 'response_size_stats', 1, 'total_data', CAST(t AS DOUBLE) FROM st
UNION ALL SELECT 'response_size_stats', 2, 'max_data', CAST(mx AS DOUBLE) FROM st
UNION ALL SELECT 'response_size_stats', 3, 'min_data', CAST(mn AS DOUBLE) FROM st
UNION ALL SELECT 'response_size_stats', 4, 'avg_data', CAST(av AS DOUBLE) FROM st
UNION ALL
SELECT 'client_errors_by_weekday', CAST(row_number() OVER (ORDER BY day_of_week ASC NULLS FIRST) AS INTEGER),
       day_name, CAST(c AS DOUBLE) FROM ew
UNION ALL
SELECT 'peak_error_weekday', 1, day_name, CAST(c AS DOUBLE)
FROM (SELECT * FROM ew ORDER BY c DESC, day_of_week ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT 'largest_responses', CAST(row_number() OVER (ORDER BY response_size DESC NULLS LAST) AS INTEGER),
       NULL, CAST(response_size AS DOUBLE) FROM lr
"""


STACKED_REPORT = _stacked_report(
    _PARSED + r"""
, req AS (SELECT client_ip, "timestamp", endpoint, status_code, response_size, is_asset, is_4xx,
                 CAST(day_of_week AS INTEGER) AS day_of_week, day_name FROM labelled)
""",
    with_rejected=True,
)

STACKED_REPORT_FROM_TABLE = _stacked_report(
    r"""
WITH req AS (
  SELECT client_ip, "timestamp", endpoint, status_code, response_size,
         coalesce(endpoint LIKE '%.jpg' OR endpoint LIKE '%.png' OR endpoint LIKE '%.css'
                  OR endpoint LIKE '%.js' OR endpoint LIKE '%.ico', false) AS is_asset,
         coalesce(status_code BETWEEN 400 AND 499, false) AS is_4xx,
         CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day_of_week,
         coalesce(dayname("timestamp"), 'Unknown') AS day_name
  FROM loaded_requests
)
""",
    with_rejected=False,
)

INGESTED_REQUESTS = _PARSED + r"""
SELECT line_id, client_ip, "timestamp", method, endpoint, status_code, response_size, log_file, line_no
FROM parsed
"""

EXPORTED_REQUESTS = _PARSED + r"""
SELECT nullif(client_ip, '') AS client_ip, "timestamp", nullif(method, '') AS method,
       nullif(endpoint, '') AS endpoint, status_code, response_size
FROM parsed
"""

ON_TIME_TRAFFIC_PER_DAY = _PARSED + r"""
, shipped AS (SELECT DISTINCT line_id, shipped_at FROM access_lines)
, flagged AS (
  SELECT p."timestamp", p.response_size,
         s.shipped_at >= (CAST(p."timestamp" AS TIMESTAMP) + INTERVAL 4 DAY) AT TIME ZONE 'UTC' AS late
  FROM parsed p JOIN shipped s USING (line_id)
  WHERE p."timestamp" IS NOT NULL
)
SELECT "timestamp", count(*) FILTER (WHERE NOT late) AS requests,
       CAST(sum(response_size) FILTER (WHERE NOT late) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE late) AS late_requests
FROM flagged GROUP BY 1 HAVING count(*) FILTER (WHERE NOT late) > 0
"""

CLIENT_SESSIONS = _PARSED + r"""
, ev AS (
  SELECT client_ip, response_size,
         CASE WHEN regexp_full_match(substr(t[4], 2),
                                     '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND regexp_full_match(t[5], '[+-][0-9]{4}\]')
              THEN try_strptime(substr(t[4], 2) || ' ' || substr(t[5], 1, 5), '%d/%b/%Y:%H:%M:%S %z') END
           AS instant
  FROM tok JOIN parsed USING (line_id)
)
, marked AS (
  SELECT *, CASE WHEN lag(instant) OVER w IS NULL OR instant - lag(instant) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS st
  FROM ev WHERE instant IS NOT NULL AND client_ip IS NOT NULL
  WINDOW w AS (PARTITION BY client_ip ORDER BY instant)
)
, numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY client_ip ORDER BY instant, st DESC ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked
)
SELECT client_ip, CAST(min(instant) AT TIME ZONE 'UTC' AS TIMESTAMP) AS session_start,
       CAST(max(instant) AT TIME ZONE 'UTC' AS TIMESTAMP) AS session_end, count(*) AS requests,
       CAST(sum(response_size) AS BIGINT) AS total_bytes
FROM numbered GROUP BY client_ip, sid
"""

WEEKLY_RETENTION = _PARSED + r"""
, pairs AS (
  SELECT DISTINCT CAST(date_trunc('week', "timestamp") AS DATE) AS week_start, client_ip
  FROM parsed WHERE "timestamp" IS NOT NULL AND client_ip IS NOT NULL
)
SELECT p.week_start, count(*) AS clients, count(q.client_ip) AS returning_clients,
       CAST(count(q.client_ip) AS DOUBLE) / count(*) AS return_share
FROM pairs p LEFT JOIN pairs q
  ON q.client_ip = p.client_ip AND q.week_start + INTERVAL 7 DAY = p.week_start
GROUP BY 1
"""

_COMBINED = _PARSED + r"""
, ends AS (
  SELECT DISTINCT line_id, regexp_extract(value,
         '(?s)" [^ "]+ [^ "]+ "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"\r?\z', ['referrer', 'user_agent']) AS q
  FROM access_lines
  WHERE regexp_matches(value, '(?s)" [^ "]+ [^ "]+ "(?:[^"\\]|\\.)*" "(?:[^"\\]|\\.)*"\r?\z')
)
"""

BUSIEST_USER_AGENTS = _COMBINED + r"""
SELECT q.user_agent AS user_agent, count(*) AS count FROM ends GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

SITES_THAT_REFER = _COMBINED + r"""
, sites AS (
  SELECT client_ip, regexp_extract(q.referrer, '(?s)\A[A-Za-z0-9+.-]+://([^/?#]+)', 1) AS site
  FROM parsed JOIN ends USING (line_id)
)
SELECT translate(site, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
       count(*) AS requests, count(DISTINCT client_ip) AS clients
FROM sites WHERE site <> '' GROUP BY 1
"""

LINKS_TO_MISSING_PAGES = _COMBINED + r"""
SELECT q.referrer AS referrer, endpoint, count(*) AS requests, count(DISTINCT client_ip) AS clients,
       max("timestamp") AS last_day
FROM parsed JOIN ends USING (line_id)
WHERE status_code = 404 AND q.referrer NOT IN ('', '-') GROUP BY 1, 2
"""

DAYS_WITHOUT_LOG = _PARSED + r"""
, days AS (
  SELECT DISTINCT string_split(log_file, '/')[-2] AS server, "timestamp" AS day
  FROM parsed WHERE "timestamp" IS NOT NULL
), gaps AS (
  SELECT server, day, lag(day) OVER (PARTITION BY server ORDER BY day) AS earlier FROM days
)
SELECT server, earlier + 1 AS first_day, day - 1 AS last_day, day - earlier - 1 AS missing_days
FROM gaps WHERE day - earlier > 1
"""

# Requests with a readable time, `s` seconds after 1970.
TIMED_REQUESTS = _PARSED + r"""
, timed AS (
  SELECT parsed.*, CAST(epoch("timestamp") AS BIGINT) + 3600 * CAST(substr(t[4], 14, 2) AS INT)
         + 60 * CAST(substr(t[4], 17, 2) AS INT) + CAST(substr(t[4], 20, 2) AS INT)
         - CAST(t[5][1] || '1' AS INT) * (3600 * CAST(t[5][2:3] AS INT) + 60 * CAST(t[5][4:5] AS INT)) AS s
  FROM tok JOIN parsed USING (line_id)
  WHERE "timestamp" IS NOT NULL AND regexp_full_match(t[5], '[+-]([01][0-9]|2[0-3])[0-5][0-9]\]')
)
"""

PEAK_RATE_PER_CLIENT = TIMED_REQUESTS + r"""
, rates AS (
  SELECT client_ip, s, count(*) OVER (PARTITION BY client_ip ORDER BY s RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n
  FROM timed
)
SELECT client_ip, n AS peak_requests, CAST(make_timestamp(s * 1000000) AS TIMESTAMP) AS peak_start
FROM rates QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY n DESC, s) = 1
"""

PAGE_STEPS = TIMED_REQUESTS + r"""
, steps AS (
  SELECT endpoint, s, lag(endpoint) OVER visit AS page, lag(s) OVER visit AS page_s
  FROM timed WHERE NOT regexp_matches(endpoint, '\.(jpg|png|css|js|ico)$')
  WINDOW visit AS (PARTITION BY client_ip ORDER BY s, log_file, line_no, line_id)
)
SELECT CASE WHEN s - page_s <= 1800 THEN page END AS from_endpoint, endpoint AS to_endpoint, count(*) AS requests
FROM steps GROUP BY 1, 2
"""

# --- CSV exports ------------------------------------------------------------------------

_CSV_SPLIT = r"""
WITH src AS (
  SELECT csv_file, line_no,
         CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS line
  FROM csv_lines
), split AS (
  SELECT csv_file, line_no, line,
         NOT regexp_full_match(line,
           '(?:"(?:[^"]|"")*"|[^",][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|))*') AS malformed,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END)
           AS all_fields
  FROM src
), records AS (
  SELECT csv_file, line_no, line, malformed,
         CASE WHEN malformed THEN NULL ELSE all_fields END AS fields
  FROM split WHERE line_no <> 1
), headers AS (
  SELECT csv_file, CASE WHEN malformed THEN NULL ELSE all_fields END AS header
  FROM split WHERE line_no = 1
), kept AS (
  SELECT r.csv_file, r.line_no, h.header,
         list_concat(r.fields, list_transform(range(len(h.header) - len(r.fields)), lambda x: NULL::VARCHAR))
           AS fields
  FROM records r JOIN headers h USING (csv_file)
  WHERE h.header IS NOT NULL AND r.line <> '' AND NOT r.malformed AND len(r.fields) <= len(h.header)
), conformed AS (
  SELECT csv_file, line_no,
         fields[list_position(header, 'client_ip')] AS client_ip,
         fields[list_position(header, 'timestamp')] AS "timestamp",
         fields[list_position(header, 'method')] AS method,
         fields[list_position(header, 'endpoint')] AS endpoint,
         fields[list_position(header, 'status_code')] AS status_code,
         fields[list_position(header, 'response_size')] AS response_size
  FROM kept
  WHERE list_has_all(header, ['client_ip', 'timestamp', 'method', 'endpoint', 'status_code', 'response_size'])
)
"""


def _marker_null(col: str) -> str:
    markers = ", ".join("'" + m.replace("'", "''") + "'" for m in (
        "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
        "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"))
    return f'CASE WHEN "{col}" IN ({markers}) THEN NULL ELSE "{col}" END AS "{col}"'


SCANNED_CSV_RECORDS = _CSV_SPLIT + "SELECT csv_file, line_no, fields, malformed FROM records"

CSV_KEPT_RECORDS = _CSV_SPLIT + "SELECT csv_file, line_no, fields FROM kept"

CSV_CONFORMED = _CSV_SPLIT + r"""
SELECT csv_file, line_no, client_ip, "timestamp", method, endpoint, status_code, response_size
FROM conformed
"""

CSV_CLEANED = _CSV_SPLIT + "SELECT csv_file, line_no, " + ", ".join(
    _marker_null(c)
    for c in ("client_ip", "timestamp", "method", "endpoint", "status_code", "response_size")
) + " FROM conformed"

CSV_HEADER_CHECK = _CSV_SPLIT + r"""
, per_file AS (
  SELECT csv_file, count(*) FILTER (WHERE line_no <> 1) AS records FROM csv_lines GROUP BY 1
)
SELECT p.csv_file,
       list_filter(['client_ip', 'timestamp', 'method', 'endpoint', 'status_code', 'response_size'],
                   lambda n: NOT list_contains(coalesce(h.header, []::VARCHAR[]), n)) AS missing_columns,
       list_filter(coalesce(h.header, []::VARCHAR[]),
                   lambda n: NOT list_contains(['client_ip', 'timestamp', 'method', 'endpoint', 'status_code',
                                           'response_size'], n)) AS extra_columns,
       coalesce(h.header, []::VARCHAR[])
         = ['client_ip', 'timestamp', 'method', 'endpoint', 'status_code', 'response_size'] AS standard_order,
       p.records,
       len(list_filter(['client_ip', 'timestamp', 'method', 'endpoint', 'status_code', 'response_size'],
                       lambda n: NOT list_contains(coalesce(h.header, []::VARCHAR[]), n))) = 0 AS accepted
FROM per_file p LEFT JOIN headers h USING (csv_file)
"""


def _int_violation(col: str) -> str:
    return (
        f"""NOT (regexp_full_match("{col}", ' *[+-]?[0-9]+ *') AND coalesce("""
        f"""TRY_CAST(trim("{col}") AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))"""
    )


CSV_LOAD_VIOLATIONS = _CSV_SPLIT + r"""
, cleaned AS (SELECT csv_file, line_no, """ + ", ".join(
    _marker_null(c)
    for c in ("client_ip", "timestamp", "method", "endpoint", "status_code", "response_size")
) + r""" FROM conformed)
, cells AS (
  SELECT csv_file, line_no, 'client_ip' AS column_name, client_ip AS value, length(client_ip) > 50 AS bad
  FROM cleaned
  UNION ALL
  SELECT csv_file, line_no, 'timestamp', "timestamp",
         NOT (regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND substr("timestamp", 1, 4) <> '0000'
              AND try_strptime("timestamp", '%Y-%m-%d') IS NOT NULL)
  FROM cleaned
  UNION ALL
  SELECT csv_file, line_no, 'method', method, length(method) > 10 FROM cleaned
  UNION ALL
  SELECT csv_file, line_no, 'status_code', status_code, """ + _int_violation("status_code") + r""" FROM cleaned
  UNION ALL
  SELECT csv_file, line_no, 'response_size', response_size, """ + _int_violation("response_size") + r"""
  FROM cleaned
)
SELECT csv_file, line_no, column_name, value FROM cells WHERE value IS NOT NULL AND bad
"""

REQUEST_TABLE_AFTER_CSV_LOADS = CSV_LOAD_VIOLATIONS.replace(
    "SELECT csv_file, line_no, column_name, value FROM cells WHERE value IS NOT NULL AND bad",
    r"""
, failed AS (SELECT DISTINCT csv_file FROM cells WHERE value IS NOT NULL AND bad)
SELECT client_ip, "timestamp", method, endpoint, status_code, response_size FROM loaded_requests
UNION ALL
SELECT client_ip, CAST(try_strptime("timestamp", '%Y-%m-%d') AS DATE), method, endpoint,
       CAST(trim(status_code) AS INTEGER), CAST(trim(response_size) AS INTEGER)
FROM cleaned WHERE csv_file NOT IN (SELECT csv_file FROM failed)
""",
)

REQUEST_TABLE_AFTER_APPEND = _PARSED + r"""
, misfits AS (
  SELECT count(*) AS n FROM parsed
  WHERE length(client_ip) > 50 OR length(method) > 10
     OR status_code > 2147483647 OR response_size > 2147483647
)
SELECT client_ip, "timestamp", method, endpoint, status_code, response_size FROM loaded_requests
UNION ALL
SELECT client_ip, "timestamp", method, endpoint,
       TRY_CAST(status_code AS INTEGER), TRY_CAST(response_size AS INTEGER)
FROM parsed WHERE (SELECT n FROM misfits) = 0
"""

_REQUEST_VALUES = f'''"timestamp", {", ".join(map(_marker_null, ("client_ip", "method", "endpoint")))}, status_code, response_size'''

RECONCILED_DAYS = _PARSED + f"""
, logged AS (SELECT {_REQUEST_VALUES} FROM parsed), loaded AS (SELECT {_REQUEST_VALUES} FROM loaded_requests),
missing AS (SELECT * FROM logged EXCEPT ALL SELECT * FROM loaded),
surplus AS (SELECT * FROM loaded EXCEPT ALL SELECT * FROM logged),
sides AS (
  SELECT "timestamp", 1 AS l, 0 AS t, 0 AS m, 0 AS s FROM logged
  UNION ALL SELECT "timestamp", 0, 1, 0, 0 FROM loaded
  UNION ALL SELECT "timestamp", 0, 0, 1, 0 FROM missing
  UNION ALL SELECT "timestamp", 0, 0, 0, 1 FROM surplus
)
SELECT "timestamp", sum(l)::BIGINT AS log_requests, sum(t)::BIGINT AS table_rows,
       sum(m)::BIGINT AS missing_rows, sum(s)::BIGINT AS surplus_rows
FROM sides GROUP BY 1
"""

REQUEST_TABLE_AFTER_BACKFILL = _PARSED + f"""
, logged AS (SELECT {_REQUEST_VALUES} FROM parsed), loaded AS (SELECT {_REQUEST_VALUES} FROM loaded_requests),
missing("timestamp", client_ip, method, endpoint, status_code, response_size) AS (SELECT * FROM logged EXCEPT ALL SELECT * FROM loaded)
SELECT client_ip, "timestamp", method, endpoint, status_code, response_size FROM loaded_requests
UNION ALL
SELECT client_ip, "timestamp", method, endpoint, CAST(status_code AS INT), CAST(response_size AS INT) FROM missing
WHERE coalesce(length(client_ip) <= 50, true) AND coalesce(length(method) <= 10, true)
  AND coalesce(status_code <= 2147483647, true) AND coalesce(response_size <= 2147483647, true)
"""
