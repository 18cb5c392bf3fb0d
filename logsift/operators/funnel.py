"""How many visitors complete given steps in order within a time limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LIMIT_SECONDS = 3600


def shop_steps(endpoint: str = "endpoint") -> list[Column]:
    """From a product page to the cart, the checkout and a finished order."""
    page = F.substring_index(endpoint, "?", 1)
    return [page.startswith("/products/"), page == "/cart", page == "/checkout", page == "/checkout/done"]


def conversion_funnel(requests: DataFrame, steps: Sequence[Column], limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """Per server and step, the clients that reach it: server, step, clients.

    Takes parsed requests with `server` and `second`, and one condition for each step. A client
    reaches a step if it has requests for it and all steps before, each later than the
    one before (not in the same second), the last at most `limit_seconds` after the first.

    For each request for a step, only the latest possible start of such a chain matters; it
    is passed on from step to step. Time is cut into parts as long as the limit, and
    each part also gets the one before, so a client that never pauses is spread over
    many small windows.
    """
    step = F.coalesce(*[F.when(condition, k) for k, condition in enumerate(steps, 1)])
    seen = requests.select("server", "client_ip", "second", step.alias("step"))
    # Other requests only tell that the server has any.
    seen = seen.select(
        "server", F.when(F.col("step").isNotNull(), F.col("client_ip")).alias("client_ip"), F.when(F.col("step").isNotNull(), F.col("second")).alias("second"), "step", F.col("second").isNotNull().alias("timed")
    ).distinct()
    own = F.floor(F.col("second") / limit_seconds)
    events = seen.where("step is not null").withColumn("own", own).withColumn("part", F.explode(F.array("own", F.col("own") + 1))).where("part is not null")
    earlier = Window.partitionBy("server", "client_ip", "part").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("start1", F.when(F.col("step") == 1, F.col("second")))
    for k in range(2, len(steps) + 1):
        events = events.withColumn(f"start{k}", F.when(F.col("step") == k, F.max(f"start{k - 1}").over(earlier)))
    start = F.coalesce(*[f"start{k}" for k in range(1, len(steps) + 1)])
    reached = events.where((F.col("part") == F.col("own")) & (F.col("second") - start <= limit_seconds))
    furthest = reached.groupBy("server", "client_ip").agg(F.max("step").alias("furthest"))
    counts = furthest.groupBy("server").agg(*[F.count_if(F.col("furthest") >= k).alias(f"clients{k}") for k in range(1, len(steps) + 1)])
    servers = seen.where("timed").select("server").distinct()
    rows = F.array(*[F.struct(F.lit(k).alias("step"), F.coalesce(f"clients{k}", F.lit(0)).alias("clients")) for k in range(1, len(steps) + 1)])
    return servers.join(counts, "server", "left").select("server", F.inline(rows))
