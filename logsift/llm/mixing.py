"""Mix sources to target weights by dependent rounding of copy numbers."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.byte_hashes import blocks, word_spans
from logsift.llm.tables import filled_key, read_table, saved

WEIGHTS = (3.0, 1.0, 2.0)
GROUP_ROWS = 20_000
FAN_IN = 64
_CLOSE = 1e-9


@F.arrow_udf(T.LongType())
def count_words(text: pa.Array) -> pa.Array:
    """Runs of anything but ASCII white space in each text; none in a null one."""
    counts = [np.diff(word_spans(block)[2]) for block in blocks(text)]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How much the mixture takes of each source: columns _source, source_size, target.

    `sizes` has a row for each source: `source` (null is a source), `_source` (never
    null) and `source_size`. In code-point order, null last, the sources get the
    `weights` in turn and divide `share` times the total size by them. No target
    passes `most` times its source's size; what a source can't give goes to the
    others by weight.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    # By how soon a source reaches its limit: those before are full, and the rest is divided by weight.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "_source")
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    rows = rows.withColumn("level", (total * share - full) / left)
    level = F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(Window.partitionBy())
    target = F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most")))
    return rows.select("_source", "source_size", target.cast("double").alias("target"))


def round_by_pairs(sizes: Sequence[int], chances: Sequence[float], draws: np.random.Generator, last: bool) -> list[float]:
    """Turn chances between 0 and 1 into 0s and 1s that keep the expected total size.

    Two open rows at a time, one gains size-weighted chance and the other loses
    as much, until one of them is settled; which way is drawn so that each row's
    own chance stays what it was. One row may stay open; with `last` it is rounded.
    """
    out, held = list(chances), None
    for i, size in enumerate(sizes):
        if not _CLOSE < out[i] < 1 - _CLOSE:
            out[i] = round(out[i])
            continue
        if held is not None:
            mine, other = sizes[held] * out[held], size * out[i]
            up = min(sizes[held] - mine, other)
            down = min(mine, size - other)
            move = up if draws.random() * (up + down) < down else -down
            out[held], out[i] = (mine + move) / sizes[held], (other - move) / size
            for k in (held, i):
                if not _CLOSE < out[k] < 1 - _CLOSE:
                    out[k] = round(out[k])
            held = next((k for k in (held, i) if 0 < out[k] < 1), None)
        else:
            held = i
    if last and held is not None:
        out[held] = round(out[held])
    return out


def _settle(rows: DataFrame, seed: int, last: bool) -> DataFrame:
    """Round the chances within each source and group; with `last`, leave none open."""

    def settle(group: pa.Table) -> pa.Table:
        # Large documents first, so that what stays open is small.
        order = [("_size", "descending"), ("_draw", "ascending")]
        group = group.sort_by(order)
        name, number = group["_source"][0].as_py(), group["_group"][0].as_py()
        draws = np.random.default_rng([seed, zlib.crc32(name.encode()), number])
        chances = round_by_pairs(group["_size"].to_pylist(), group["_chance"].to_pylist(), draws, last)
        return group.set_column(group.column_names.index("_chance"), "_chance", pa.array(chances, pa.float64()))

    return rows.groupBy("_source", "_group").applyInArrow(settle, rows.schema)


def mix_sources(
    rows: DataFrame,
    size: str,
    key: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 29,
) -> DataFrame:
    """How often the mixture takes each row: `key`, `source`, `size`, source_size, target and copies.

    Every row of a source has the same expected number of copies, the source's
    target (`source_targets`) over its size. Its fraction is rounded by pairs
    (`round_by_pairs`): first within groups of about GROUP_ROWS rows, then what
    stayed open in up to FAN_IN groups together, and so on up a tree whose root is
    one group for each source. So a source's total misses its target by less than
    one document. Draws depend on keys alone, so reruns agree.

    Null sources are one source; rows of size 0 or null are never taken; rows that
    repeat a key are rounded one by one; an empty table gives an empty result.
    """
    sized = rows.select(
        F.col(key).alias("_key"),
        F.col(source).alias("source"),
        filled_key(source).alias("_source"),
        F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("_size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_draw"),
    )
    sized = saved(sized, "mix-sizes")
    totals = sized.groupBy("source", "_source").agg(F.sum("_size").alias("source_size"))
    targets = saved(source_targets(totals, weights, share, most), "mix-targets")
    groups = sized.count() // GROUP_ROWS + 1
    expected = F.when(F.col("_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level = (
        sized.join(targets, "_source")
        .withColumn("_copies", F.floor(expected + _CLOSE))
        .withColumn("_chance", F.greatest(expected - F.col("_copies"), F.lit(0.0)))
        .withColumn("_group", F.pmod(F.col("_draw"), F.lit(groups)))
    )
    settled = []
    while True:
        level = saved(_settle(level, seed, last=groups == 1), "mix-level")
        still_open = F.col("_chance").between(_CLOSE, 1 - _CLOSE)
        settled.append(level.where(~still_open))
        if groups == 1:
            break
        groups = -(-groups // FAN_IN)
        level = level.where(still_open).withColumn("_group", F.pmod(F.col("_draw"), F.lit(groups)))
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    copies = (F.col("_copies") + F.col("_chance")).cast("long").alias("copies")
    return out.select(F.col("_key").alias(key), F.col("source").alias(source), F.col("_size").alias(size), "source_size", "target", copies)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the words that a mixture of 150% of all words takes of each."""
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return mix_sources(rows, "size").withColumn("taken", F.col("size") * F.col("copies")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
