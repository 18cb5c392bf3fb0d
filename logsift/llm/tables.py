"""Input tables, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.plans.layout import fresh_dir, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def saved(rows: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """The same rows, computed once and read back from shared storage.

    What follows no longer depends on executors that computed them, and Spark
    knows the table's true size when it plans joins with it. A filter on the column
    `by` reads no other rows.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path, partitionBy=by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def filled_key(name: str) -> Column:
    """A text key that is never null: null and every value stay apart."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))
