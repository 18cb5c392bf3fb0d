"""Readers for raw request-log input.

Two layouts are supported:

* a line table as delivered by a log shipper (Parquet, one row per delivered
  line: line_id, log_file, line_no, value, shipped_at), where a line can be
  delivered more than once under the same line_id;
* plain text log files, one request per line.

Both return the same columns, so every later stage works on either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("line_id", "log_file", "line_no", "value", "shipped_at")


def _not_found(err: AnalysisException) -> bool:
    cls = getattr(err, "getCondition", None)
    condition = cls() if cls else None
    return condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_access_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Delivered log lines from a Parquet line table (file, folder or glob).

    Raises FileNotFoundError when the path does not exist.
    """
    paths = [path] if isinstance(path, str) else list(path)
    try:
        df = spark.read.parquet(*paths)
    except AnalysisException as err:
        if _not_found(err):
            raise FileNotFoundError(f"log input not found: {', '.join(paths)}") from err
        raise
    return df.select(*LINE_COLUMNS)


def read_log_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines of plain-text log files, in the line-table layout.

    log_file comes from the file's path. Text files carry no delivery ids or
    line numbers, so line_id is a per-scan row id (each line is its own
    delivery) and line_no and shipped_at are NULL.
    Raises FileNotFoundError when the path does not exist.
    """
    paths = [path] if isinstance(path, str) else list(path)
    try:
        df = spark.read.text(*paths)
    except AnalysisException as err:
        if _not_found(err):
            raise FileNotFoundError(f"log input not found: {', '.join(paths)}") from err
        raise
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("log_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value"),
        F.lit(None).cast("timestamp").alias("shipped_at"),
    )


def read_log_listing(spark: SparkSession, path: str) -> DataFrame:
    """Listing of the log directory: log_file, server, size_bytes, modified_at."""
    return spark.read.parquet(path).select("log_file", "server", "size_bytes", "modified_at")
