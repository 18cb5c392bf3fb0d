"""Server errors in context: unusual periods, and how long ago an endpoint last worked.

All functions take parsed requests with `server` and `second`, the request time in
seconds since 1970; requests without one are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.requests import is_server_error

SLOT_SECONDS = 300
HOURS_A_WEEK = 168
PART_SECONDS = 3600


def error_episodes(requests: DataFrame, least_errors: int = 5, spreads: int = 5) -> DataFrame:
    """Per server, the periods with far more server errors than usual for that weekday and hour (UTC).

    Requests are counted in slots of five minutes. A slot is compared with all slots
    of the same server, weekday and hour: it is disturbed if its errors are at least
    `least_errors` and exceed their median by more than `spreads` times the median
    distance from it. Disturbed slots that follow each other make one episode.
    """
    slot = F.floor(F.col("second") / SLOT_SECONDS) * SLOT_SECONDS
    errors = F.count_if(is_server_error("status_code") & F.col("second").isNotNull()).alias("errors")
    slots = requests.groupBy("server", slot.alias("slot")).agg(errors, F.count("second").alias("requests")).where("requests > 0")
    # A server has twelve slots in each hour of a week: few rows for each group.
    alike = Window.partitionBy("server", F.floor(F.col("slot") / 3600) % HOURS_A_WEEK)
    judged = slots.withColumn("usual", F.median("errors").over(alike))
    judged = judged.withColumn("spread", F.median(F.abs(F.col("errors") - F.col("usual"))).over(alike))
    disturbed = judged.where((F.col("errors") >= least_errors) & (F.col("errors") > F.col("usual") + spreads * F.col("spread")))
    in_order = Window.partitionBy("server").orderBy("slot")
    first = F.coalesce(F.col("slot") - F.lag("slot").over(in_order) != SLOT_SECONDS, F.lit(True))
    episodes = disturbed.withColumn("first", first).withColumn("start", F.max(F.when(F.col("first"), F.col("slot"))).over(in_order))
    found = episodes.groupBy("server", "start").agg(F.max("slot").alias("last"), F.sum("errors").alias("server_errors"), F.sum("requests").alias("requests"))
    return found.select(
        "server",
        F.timestamp_seconds("start").alias("episode_start"),
        F.timestamp_seconds(F.col("last") + SLOT_SECONDS).alias("episode_end"),
        "server_errors",
        "requests",
    )


def last_success_before_error(requests: DataFrame) -> DataFrame:
    """For each server error, when the same endpoint of the server last answered with status 200 to 399.

    Takes `line_id` and `endpoint` too. Successes in the same second don't count. Time is
    cut into hours: within an hour, errors and successes are put in order together;
    for earlier hours only the last success of each is looked at. So a busy endpoint
    is spread over many small windows.
    """
    worked, failed = F.coalesce(F.col("status_code").between(200, 399), F.lit(False)), is_server_error("status_code")
    answers = requests.where(worked | failed).select(
        "line_id", "server", "endpoint", "second", failed.alias("failed"), F.when(worked, F.col("second")).alias("worked"), F.floor(F.col("second") / PART_SECONDS).alias("part")
    )
    before = Window.partitionBy("server", "endpoint", "part").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    errors = answers.withColumn("recent", F.max("worked").over(before)).where("failed and second is not null")
    parts = answers.groupBy("server", "endpoint", "part").agg(F.max("worked").alias("worked"))
    earlier = Window.partitionBy("server", "endpoint").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.max("worked").over(earlier)).drop("worked")
    last = F.coalesce("recent", "earlier")
    return errors.join(parts, ["server", "endpoint", "part"]).select(
        "line_id",
        "server",
        "endpoint",
        F.timestamp_seconds("second").alias("failed_at"),
        F.timestamp_seconds(last).alias("last_success_at"),
        (F.col("second") - last).alias("seconds_since_success"),
    )
