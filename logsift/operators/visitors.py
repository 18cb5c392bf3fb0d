"""Where visitors come from, what they use, and how fast they ask."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.combined import REFERRER, USER_AGENT, is_combined, quoted_field, site_of
from logsift.functions.requests import server_of
from logsift.operators.analytics import not_asset
from logsift.operators.parse import parse_requests


def top_user_agents(lines: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most frequent user agents of combined-format lines, ties by name."""
    agents = lines.where(is_combined("value")).select("line_id", quoted_field("value", USER_AGENT).alias("user_agent")).distinct()
    counted = agents.groupBy("user_agent").agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy(F.col("count").desc(), "user_agent").limit(k)


def referred_requests(lines: DataFrame) -> DataFrame:
    """Parsed requests of combined-format lines with their `referrer`; copies are not removed."""
    combined = lines.where(is_combined("value")).withColumn("referrer", quoted_field("value", REFERRER))
    return parse_requests(combined, keep=("referrer",), dedupe=False)


def referring_sites(lines: DataFrame) -> DataFrame:
    """Per site that referred visitors: requests and distinct clients."""
    visits = referred_requests(lines).select("line_id", "client_ip", site_of("referrer").alias("site")).where("site <> ''").distinct()
    # One row per site and client first, so that a site with most visits is not one task's work.
    clients = visits.groupBy("site", "client_ip").agg(F.count(F.lit(1)).alias("requests"))
    return clients.groupBy("site").agg(F.sum("requests").alias("requests"), F.count("client_ip").alias("clients"))


def broken_links(lines: DataFrame) -> DataFrame:
    """Per referrer and missing page (status 404): requests, distinct clients and the last day."""
    missing = referred_requests(lines).where("status_code = 404 and referrer not in ('', '-')")
    missing = missing.select("line_id", "referrer", "endpoint", "client_ip", "timestamp").distinct()
    clients = missing.groupBy("referrer", "endpoint", "client_ip").agg(F.count(F.lit(1)).alias("requests"), F.max("timestamp").alias("last_day"))
    return clients.groupBy("referrer", "endpoint").agg(
        F.sum("requests").alias("requests"), F.count("client_ip").alias("clients"), F.max("last_day").alias("last_day")
    )


def missing_log_days(lines: DataFrame) -> DataFrame:
    """Per server, each run of dates without a request between its first and last date."""
    requests = parse_requests(lines, keep=("log_file",), dedupe=False)
    days = requests.where("timestamp is not null").select(server_of("log_file").alias("server"), "timestamp").distinct()
    before = F.lag("timestamp").over(Window.partitionBy("server").orderBy("timestamp"))
    gaps = days.withColumn("before", before).where("datediff(timestamp, before) > 1")
    return gaps.select(
        "server",
        F.date_add("before", 1).alias("first_day"),
        F.date_sub("timestamp", 1).alias("last_day"),
        (F.date_diff("timestamp", "before") - 1).cast("bigint").alias("missing_days"),
    )


def client_peak_rates(requests: DataFrame, seconds: int = 60) -> DataFrame:
    """Per client, the most requests within any `seconds`, and when that was first reached.

    Takes parsed requests with `second`, the request time in seconds since 1970. Time is
    cut into parts `seconds` long, and each part also gets the next one's requests; so
    a client with very many requests is spread over many small windows.
    """
    counts = requests.where("client_ip is not null").groupBy("client_ip", "second").agg(F.count("second").alias("n")).where("n > 0")
    own = F.floor(F.col("second") / seconds)
    parts = counts.withColumn("own", own).withColumn("part", F.explode(F.array("own", F.col("own") - 1)))
    ahead = Window.partitionBy("client_ip", "part").orderBy("second").rangeBetween(0, seconds - 1)
    rates = parts.withColumn("rate", F.sum("n").over(ahead)).where("part = own")
    best = rates.groupBy("client_ip").agg(F.max(F.struct("rate", (-F.col("second")).alias("earliest"))).alias("best"))
    return best.select("client_ip", F.col("best.rate").alias("peak_requests"), F.timestamp_seconds(-F.col("best.earliest")).alias("peak_start"))


def page_transitions(requests: DataFrame, seconds: int = 1800) -> DataFrame:
    """How often each page is asked for after each other page, or as a visit's first (from_endpoint NULL).

    Takes parsed requests with `second`, log_file and line_no. The page before is the
    same client's latest one, at most `seconds` earlier. Time is cut into parts `seconds`
    long, and each part also gets the one before; so a client with very many requests is
    spread over many small windows.
    """
    own = F.floor(F.col("second") / seconds)
    parts = requests.where(not_asset()).withColumn("own", own).withColumn("part", F.explode(F.array("own", F.col("own") + 1))).where("part is not null")
    in_order = Window.partitionBy("client_ip", "part").orderBy("second", "log_file", "line_no", "line_id")
    steps = parts.withColumn("before", F.lag(F.struct("second", "endpoint")).over(in_order)).where("part = own")
    came_from = F.when(F.col("second") - F.col("before.second") <= seconds, F.col("before.endpoint"))
    return steps.groupBy(came_from.alias("from_endpoint"), F.col("endpoint").alias("to_endpoint")).agg(F.count(F.lit(1)).alias("requests"))
