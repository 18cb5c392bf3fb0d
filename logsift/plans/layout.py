"""Where the input tables live inside a tables folder, and where jobs may write.

A tables folder holds one Parquet table per name: access_lines, log_files,
csv_lines and loaded_requests. Jobs that write (exports, request tables,
streaming sinks and checkpoints) write below the shared folder that the
cluster names in `spark.checkpoint.dir`, each run in a fresh sub-folder.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from logsift.sources import read_access_lines, read_csv_lines, read_log_listing, read_request_table

log = logging.getLogger(__name__)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_access_lines(spark, table_path(tables_dir, "access_lines"))


def visit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines of web shops, in the same layout as access_lines."""
    return read_access_lines(spark, table_path(tables_dir, "visit_lines"))


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_listing(spark, table_path(tables_dir, "log_files"))


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_csv_lines(spark, table_path(tables_dir, "csv_lines"))


def loaded_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_request_table(spark, table_path(tables_dir, "loaded_requests"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs, from the session's settings.

    `spark.checkpoint.dir` when set; otherwise a folder below the session's
    warehouse directory, which is also shared storage on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        log.warning("spark.checkpoint.dir is not set; writing job outputs below %s", warehouse)
        configured = os.path.join(warehouse, "_logsift_work")
    return configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "logsift", f"{name}-{uuid.uuid4().hex}")
