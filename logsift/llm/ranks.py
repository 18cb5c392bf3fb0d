"""Consecutive row numbers over large tables without a single ordering task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, groups: list[str], bucket: str, order: list[str | Column], name: str) -> DataFrame:
    """Add column `name`: 0, 1, 2, ... within each combination of `groups`, by `bucket` and then `order`.

    `bucket` is a column that splits every group into parts of a size that one
    task can sort; neither it nor the group columns may be null. Row counts per
    part are summed up first, so that each part is numbered by itself.
    """
    keys = [*groups, bucket]
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    parts = parts.select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_inside", inside).join(parts, keys).withColumn(name, F.col("_before") + F.col("_inside") - 1).drop("_before", "_inside")
