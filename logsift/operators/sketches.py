"""Bounded-memory estimates: distinct clients and the most requested endpoints.

Distinct counts use mergeable Theta sketches (Apache DataSketches, as built
into Spark): each task keeps one sketch per group, holding at most about
2 x 2^16 64-bit hashes, and the sketches are merged after the shuffle, so no
client list is ever gathered. Up to 2^16 distinct values per group a sketch
holds every hash and the count is exact; above that its standard error is
about 0.4% (1 / sqrt(2^16)).

Frequent items use Spark's approx_top_k (a frequent-items sketch per task,
merged); its count error is at most about 3.5 / maxItemsTracked of the
number of rows counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THETA_LG_NOM_ENTRIES = 16
TOP_K_TRACKED = 10_000


def approx_distinct(col: Column | str, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> Column:
    """Estimated number of distinct non-NULL values (exact up to 2^lg_nom_entries)."""
    c = F.col(col) if isinstance(col, str) else col
    # The sketch skips empty strings, so none is given to it; NULL stays NULL.
    filled = F.concat(F.lit("="), c.cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(filled, lg_nom_entries))


def approx_distinct_clients(requests: DataFrame) -> DataFrame:
    """One row: distinct_clients, an estimate of the distinct client_ip strings."""
    return requests.agg(approx_distinct("client_ip").cast("bigint").alias("distinct_clients"))


def approx_distinct_clients_per_day(requests: DataFrame) -> DataFrame:
    """Per request date (NULL one group): exact requests and estimated distinct clients."""
    return requests.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("requests"),
        approx_distinct("client_ip").cast("bigint").alias("distinct_clients"),
    )


def approx_top_counts(df: DataFrame, key: str, k: int, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """About the k most frequent non-NULL values of `key` with estimated counts."""
    sketch = F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(tracked))
    top = df.agg(sketch.alias("_top")).select(F.inline("_top"))
    return top.select(
        F.col("item").alias(key), F.col("count").cast("bigint").alias("count")
    ).orderBy(F.col("count").desc(), F.col(key).asc())
