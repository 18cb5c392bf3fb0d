"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.ranks import numbered
from logsift.llm.tables import filled_key, read_table

_DRAWS = 1 << 30


def interleave_into_shards(rows: DataFrame, shards: int = 8, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, 2, ... in each shard).

    The rows of every source are shuffled by a seeded hash of `key` and spread
    evenly over the interval from 0 to 1; all rows in the order of these
    fractions are then cut into shards whose row counts differ by at most one.
    So each shard holds each source's share to within a row or so.

    Null sources count as one source. Rows that repeat a key are placed one by
    one. An empty table gives an empty result. Columns that begin with an
    underscore are reserved.
    """
    total = rows.count()
    buckets = math.isqrt(total) + 1
    drawn = rows.withColumns(
        {
            "_source": filled_key(source),
            "_draw": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 34),
        }
    ).withColumn("_bucket", F.floor(F.col("_draw") * buckets / _DRAWS))
    ranked = numbered(drawn, ["_source"], "_bucket", ["_draw", key], "_rank")
    sizes = drawn.groupBy("_source").agg(F.count(F.lit(1)).alias("_size"))
    # Each source starts at an offset of its own, so that small ones don't all meet in the middle.
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_source")), 34) / _DRAWS
    spread = ranked.join(sizes, "_source").withColumn("_fraction", (F.col("_rank") + start) / F.col("_size"))
    spread = spread.withColumn("_band", F.least(F.floor(F.col("_fraction") * buckets), F.lit(buckets - 1)))
    placed = numbered(spread, [], "_band", ["_fraction", "_source", "_rank"], "_place")
    whole = F.lit(max(total, 1))
    shard = F.floor(F.col("_place") * shards / whole)
    return placed.withColumns({"shard": shard.cast("int"), "slot": F.col("_place") - F.ceil(shard * whole / shards)}).drop(
        "_source", "_draw", "_bucket", "_rank", "_size", "_fraction", "_band", "_place"
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards: where each one goes, its size and the checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "source"
    )
    return interleave_into_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
