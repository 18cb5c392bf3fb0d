"""Exact and approximate quantiles of a whole-number column.

Exact quantiles use the nearest-rank rule: over the n non-NULL values sorted
ascending, the p-quantile is the value at 1-based position ceil(p x n),
computed with exact decimal arithmetic.

The exact plan never sorts all values in one task:

1. count rows per distinct value (map-side partial aggregation);
2. put every distinct value in a bucket whose key is monotone in the value
   (the value itself below 1024, else its position on a log scale with 512
   steps per doubling), so there are at most about 28,000 buckets for
   64-bit values;
3. running totals over the buckets (a bounded, single-partition window)
   find the bucket that holds each target position;
4. only the values of those few buckets are ranked, per target.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PROBS = (("p50", Decimal("0.5")), ("p90", Decimal("0.9")), ("p99", Decimal("0.99")))


def _bucket(v):
    shift = F.when(v < 1024, F.lit(0)).otherwise(F.floor(F.log2(v)).cast("int") - 9)
    return shift.cast("bigint") * 4096 + F.call_function("shiftright", v, shift)


def nearest_rank_quantiles(
    df: DataFrame, col: str, probs: Sequence[tuple[str, Decimal]] = DEFAULT_PROBS
) -> DataFrame:
    """One row: n and, per (name, p), the nearest-rank p-quantile of `col` (NULL when n = 0)."""
    v = F.col("v")
    counts = (
        df.select(F.col(col).cast("bigint").alias("v"))
        .where(v.isNotNull())
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("b", _bucket(v))
    )
    buckets = counts.groupBy("b").agg(F.sum("c").alias("bc"))
    ordered = Window.orderBy("b")
    buckets = buckets.select(
        "b",
        "bc",
        F.coalesce(
            F.sum("bc").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
        F.sum("bc").over(Window.partitionBy()).alias("n"),
    )
    targets = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit(p).cast("decimal(20,10)").alias("p"))
            for name, p in probs
        ]
    )
    wanted = (
        buckets.select("b", "bc", "before", "n", F.inline(targets))
        .withColumn("r", F.ceil(F.col("n").cast("decimal(38,0)") * F.col("p")).cast("bigint"))
        .where((F.col("before") < F.col("r")) & (F.col("r") <= F.col("before") + F.col("bc")))
        .select("b", "name", "before", "r", "n")
    )
    # At most one row per target: a broadcast side whose size is fixed by `probs`.
    candidates = counts.join(F.broadcast(wanted), "b")
    within = Window.partitionBy("name").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    picks = (
        candidates.withColumn("pos", F.col("before") + F.sum("c").over(within))
        .where(F.col("pos") >= F.col("r"))
        .groupBy("name", "n")
        .agg(F.min("v").alias("q"))
    )
    return picks.agg(
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"),
        *[F.max(F.when(F.col("name") == name, F.col("q"))).alias(name) for name, _ in probs],
    )


def approx_quantiles(
    df: DataFrame,
    col: str,
    probs: Sequence[tuple[str, Decimal]] = DEFAULT_PROBS,
    accuracy: int = 10_000,
) -> DataFrame:
    """One row: exact n and approximate quantiles, each a value present in the input.

    A mergeable quantile summary per task (bounded memory); the rank error
    is at most n / accuracy positions.
    """
    x = F.col(col).cast("bigint")
    q = F.percentile_approx(x, [float(p) for _, p in probs], accuracy)
    out = df.agg(F.count(x).alias("n"), q.alias("_q"))
    return out.select(
        "n", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(probs)]
    )
