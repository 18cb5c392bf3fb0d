"""Compare the requests of the log with those in the loaded request table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.csv_text import null_if_marker

TEXTS = ("client_ip", "method", "endpoint")
NUMBERS = ("status_code", "response_size")


def count_on_both_sides(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Each distinct request with log_requests and table_rows, how often either side has it.

    NULL equals NULL, and missing-value markers count as NULL, as they do when
    requests are loaded. Copies are counted before the shuffle, so it does not
    matter how often a request repeats.
    """

    def side(rows: DataFrame, in_log: int) -> DataFrame:
        texts = {name: null_if_marker(F.col(name)) for name in TEXTS}
        numbers = {name: F.col(name).cast("bigint") for name in NUMBERS}
        rows = rows.withColumns(texts | numbers)
        return rows.select("timestamp", *TEXTS, *NUMBERS, F.lit(in_log).alias("in_log"))

    both = side(requests, 1).unionByName(side(table, 0))
    return both.groupBy("timestamp", *TEXTS, *NUMBERS).agg(
        F.sum("in_log").alias("log_requests"), F.sum(1 - F.col("in_log")).alias("table_rows")
    )


def differences_per_date(counts: DataFrame) -> DataFrame:
    """Per date, the requests on each side, those missing from the table and those it has too often."""
    more = F.col("log_requests") - F.col("table_rows")
    return counts.groupBy("timestamp").agg(
        F.sum("log_requests").alias("log_requests"),
        F.sum("table_rows").alias("table_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-more, F.lit(0))).alias("surplus_rows"),
    )
