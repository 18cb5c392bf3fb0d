"""Which pages matter, and which endpoints are the same kind of page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLLOWED = 0.85  # share of importance that a page passes on
STEPS_A_PASS = 4
MOST_PARTS = 50
RARE_PERCENT = 1


def page_importance(transitions: DataFrame, work_dir: str, tolerance: float = 5e-4) -> DataFrame:
    """Rank pages by how strongly visitors' moves lead to them, directly and through other pages.

    `transitions` has from_endpoint, to_endpoint and requests. A page passes 85% of its
    importance on, by how often visitors go to each next page; the rest, and what pages
    without a next page hold, is spread evenly over all. All values add up to 1.

    That even share is the same for each page, so it is set to 1 and the result scaled in
    the end. Each pass takes STEPS_A_PASS further moves into account and writes its
    values below `work_dir`; passes end when what is missing is below `tolerance` of
    every value.
    """
    spark = transitions.sparkSession
    moves = transitions.where("from_endpoint is not null and from_endpoint <> to_endpoint")
    totals = moves.groupBy("from_endpoint").agg(F.sum("requests").alias("total"))
    share = (FOLLOWED * F.col("requests") / F.col("total")).alias("share")
    moves = moves.join(totals, "from_endpoint").select(F.col("from_endpoint").alias("page"), F.col("to_endpoint").alias("next"), share)
    moves.write.parquet(os.path.join(work_dir, "moves"))
    moves = spark.read.schema(moves.schema).parquet(os.path.join(work_dir, "moves"))

    pages = moves.select(F.explode(F.array("page", "next")).alias("page")).distinct()
    values, turn, missing = pages.withColumn("value", F.lit(1.0)), 0, 1.0
    while missing > tolerance:
        before = values
        for _ in range(STEPS_A_PASS):
            before = values
            received = moves.join(values, "page").groupBy("next").agg(F.sum(F.col("share") * F.col("value")).alias("received"))
            values = values.select("page").join(received.withColumnRenamed("next", "page"), "page", "left").select("page", (1 + F.coalesce("received", F.lit(0.0))).alias("value"))
        values = values.join(before.withColumnRenamed("value", "before"), "page")
        path = os.path.join(work_dir, f"values-{turn}")
        values.write.parquet(path)
        values = spark.read.schema(values.schema).parquet(path)
        # Each further step adds at most FOLLOWED times what the last one added.
        change = values.agg(F.max((F.col("value") - F.col("before")) / F.col("value"))).first()[0]
        missing, turn = (change or 0.0) * FOLLOWED / (1 - FOLLOWED), turn + 1
        values = values.drop("before")
    total = values.agg(F.sum("value")).first()[0]
    return values.select(F.col("page").alias("endpoint"), (F.col("value") / F.lit(total or 1.0)).alias("importance"))


def template_endpoints(requests: DataFrame, work_dir: str) -> DataFrame:
    """Every distinct endpoint with its number of requests and its template, such as /products/*.

    The path before any '?' is followed part by part. Where requests with the same template so
    far go on with more than MOST_PARTS different parts, those that fewer than
    RARE_PERCENT % of them have become '*'. Each step writes its rows below
    `work_dir`; there are as many steps as the deepest path has parts.
    """
    spark = requests.sparkSession
    parts = F.split(F.substring_index("endpoint", "?", 1), "/", -1)
    rows = requests.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests")).withColumn("parts", parts)
    rows, depth = rows.withColumn("template", F.col("parts")[0]), 0
    while True:
        path = os.path.join(work_dir, f"depth-{depth}")
        rows.write.parquet(path)
        rows, depth = spark.read.schema(rows.schema).parquet(path), depth + 1
        further = rows.where(F.size("parts") > depth)
        if not further.head(1):
            return rows.select("endpoint", "template", "requests")
        next_part = F.get("parts", F.lit(depth))
        counts = further.groupBy("template", next_part.alias("part")).agg(F.sum("requests").alias("n"))
        varied = counts.groupBy("template").agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("total")).where(F.col("different") > MOST_PARTS)
        common = counts.join(varied, "template").where(100 * F.col("n") >= RARE_PERCENT * F.col("total"))
        common = common.groupBy("template").agg(F.collect_list("part").alias("common"))  # 100 parts at most
        varied = varied.join(common, "template", "left").select("template", F.coalesce("common", F.array().cast("array<string>")).alias("common"))
        part = F.when(F.col("common").isNull() | F.array_contains("common", next_part), next_part).otherwise("*")
        longer = F.when(F.size("parts") > depth, F.concat_ws("/", "template", part)).otherwise(F.col("template"))
        rows = rows.join(varied, "template", "left").select("endpoint", "requests", "parts", longer.alias("template"))


def endpoint_templates(templated: DataFrame) -> DataFrame:
    """Per template: its requests and its distinct endpoints."""
    return templated.groupBy("template").agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("endpoints"))
