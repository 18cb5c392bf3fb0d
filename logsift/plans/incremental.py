"""Scheduled, incremental per-date traffic summary.

Each run takes in the lines whose line_id no earlier run has seen, however late
they arrive, and merges the changed dates into the summary. The
summary equals daily_traffic_summary over every distinct line seen so far:
requests, exact distinct clients, total bytes, client and server errors per
date, NULL date one group.

State lives below `state_dir`:

* lines/run_id=<id>/    line_id and shipped_at of the lines each run took in;
* requests/run_id=<id>/ the parsed requests of these lines, read by that run only;
* pairs/run_id=<id>/    (date, client) pairs first seen by each run,
                        partitioned by date, so distinct clients stay exact and
                        a run reads only the dates its new lines touch;
* summary/run_id=<id>/  the whole summary after each run (one row per date);
* commits/              one row per successful run: run number, run_id, the
                        highest shipped_at seen and whether it holds the
                        state of all runs before it. It is written last, so
                        a failed run leaves no commit and changes nothing;
                        its partial folders are never read.

A re-run on the same input finds no new lines and changes nothing.

`compact_incremental_state` merges what all runs have stored into the folders of one
run and commits it as the new beginning: runs before it are never read again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.requests import is_client_error, is_server_error
from logsift.operators.parse import parse_requests

SUMMARY_COLUMNS = (
    "timestamp", "requests", "distinct_clients", "total_bytes", "client_errors", "server_errors"
)
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("high_water_us", T.LongType()),
        T.StructField("holds_all", T.BooleanType()),
    ]
)
# Column types of the per-run state folders (run_id comes from the folder name).
STATE_SCHEMAS = {
    "lines": "line_id bigint, shipped_at timestamp, run_id string",
    "pairs": "client_ip string, timestamp date, run_id string",
    "requests": "line_id bigint, timestamp date, client_ip string, status_code bigint, response_size bigint, run_id string",
}


def _commits(spark: SparkSession, state_dir: str) -> list:
    """Committed runs in order (one small row per run), from the last one that holds the state of all before it."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(os.path.join(state_dir, "commits")).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise
    runs = sorted(rows, key=lambda r: r["run"])
    return runs[max((k for k, r in enumerate(runs) if r["holds_all"]), default=0) :]


def _commit(spark: SparkSession, state_dir: str, *record: int | str | bool | None) -> None:
    row = spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1)  # one file, which appears as a whole
    row.write.mode("append").parquet(os.path.join(state_dir, "commits"))


def _read_runs(spark: SparkSession, state_dir: str, kind: str, run_ids: list[str]) -> DataFrame | None:
    if not run_ids:
        return None
    return (
        spark.read.schema(STATE_SCHEMAS[kind])
        .option("basePath", os.path.join(state_dir, kind))
        .parquet(*[os.path.join(state_dir, kind, f"run_id={r}") for r in run_ids])
        .drop("run_id")
    )


def read_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The summary as of the last successful run (empty before the first)."""
    commits = _commits(spark, state_dir)
    if not commits:
        schema = ", ".join(
            ["timestamp date"] + [f"{c} bigint" for c in SUMMARY_COLUMNS[1:]]
        )
        return spark.createDataFrame([], schema)
    last = commits[-1]["run_id"]
    return spark.read.parquet(os.path.join(state_dir, "summary", f"run_id={last}")).select(
        *SUMMARY_COLUMNS
    )


def run_incremental_daily_traffic(
    spark: SparkSession,
    lines: DataFrame,
    state_dir: str,
) -> DataFrame:
    """Process lines that no earlier run has seen and merge them into the summary.

    `lines` is the whole line table as it stands (all lines shipped so far). Its
    line ids are compared with those of all earlier runs, so a line counts however
    late it arrives; texts are read only from the earliest new line on. Returns the
    summary after this run.
    """
    commits = _commits(spark, state_dir)
    run_id = uuid.uuid4().hex
    run_no = (commits[-1]["run"] + 1) if commits else 1
    committed = [c["run_id"] for c in commits]
    last_high = commits[-1]["high_water_us"] if commits else None
    ids = lines.select("line_id", "shipped_at").dropDuplicates(["line_id"])
    seen = _read_runs(spark, state_dir, "lines", committed)
    new_ids = ids if seen is None else ids.join(seen.select("line_id"), "line_id", "left_anti")

    lines_path = os.path.join(state_dir, "lines", f"run_id={run_id}")
    new_ids.write.parquet(lines_path)
    taken = _read_runs(spark, state_dir, "lines", [run_id])
    earliest = taken.agg(F.unix_micros(F.min("shipped_at"))).first()[0]
    if earliest is None and committed:
        return read_summary(spark, state_dir)
    new_lines = lines.where(F.col("shipped_at") >= F.timestamp_micros(F.lit(earliest or 0)))
    parsed = parse_requests(new_lines).join(taken.select("line_id"), "line_id", "left_semi")
    parsed = parsed.select("line_id", "timestamp", "client_ip", "status_code", "response_size")
    parsed.write.parquet(os.path.join(state_dir, "requests", f"run_id={run_id}"))
    requests = _read_runs(spark, state_dir, "requests", [run_id])

    delta = requests.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("d_requests"),
        F.sum("response_size").alias("d_bytes"),
        F.count("response_size").alias("d_sized"),
        F.count_if(is_client_error("status_code")).alias("d_4xx"),
        F.count_if(is_server_error("status_code")).alias("d_5xx"),
    )
    # Dates this run touches: at most one per date in the new lines, so the list
    # is small, and earlier pair state is read only for those date partitions.
    touched = [r["timestamp"] for r in requests.select("timestamp").distinct().collect()]
    pairs = requests.select("timestamp", "client_ip").where(F.col("client_ip").isNotNull()).distinct()
    old_pairs = _read_runs(spark, state_dir, "pairs", committed)
    if old_pairs is not None and touched:
        dates = [d for d in touched if d is not None]
        keep = F.col("timestamp").isin(dates) if dates else F.lit(False)
        if None in touched:
            keep = keep | F.col("timestamp").isNull()
        old_pairs = old_pairs.where(keep)
        cond = pairs["timestamp"].eqNullSafe(old_pairs["timestamp"]) & (
            pairs["client_ip"] == old_pairs["client_ip"]
        )
        pairs = pairs.join(old_pairs, cond, "left_anti")
    pairs_path = os.path.join(state_dir, "pairs", f"run_id={run_id}")
    pairs.write.partitionBy("timestamp").parquet(pairs_path)
    new_clients = _read_runs(spark, state_dir, "pairs", [run_id]).groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("d_clients")
    )

    old = (
        spark.read.parquet(os.path.join(state_dir, "summary", f"run_id={committed[-1]}"))
        if committed
        else spark.createDataFrame(
            [],
            "timestamp date, requests bigint, distinct_clients bigint, total_bytes bigint, "
            "sized bigint, client_errors bigint, server_errors bigint",
        )
    )
    d = delta.join(new_clients, delta["timestamp"].eqNullSafe(new_clients["timestamp"]), "full_outer")
    d = d.select(
        F.coalesce(delta["timestamp"], new_clients["timestamp"]).alias("timestamp"),
        "d_requests", "d_bytes", "d_sized", "d_4xx", "d_5xx", "d_clients",
    )
    m = old.join(d, old["timestamp"].eqNullSafe(d["timestamp"]), "full_outer")

    def plus(a: str, b: str):
        return (F.coalesce(old[a], F.lit(0)) + F.coalesce(d[b], F.lit(0))).cast("bigint")

    sized = plus("sized", "d_sized")
    merged = m.select(
        F.coalesce(old["timestamp"], d["timestamp"]).alias("timestamp"),
        plus("requests", "d_requests").alias("requests"),
        plus("distinct_clients", "d_clients").alias("distinct_clients"),
        F.when(sized > 0, plus("total_bytes", "d_bytes")).alias("total_bytes"),
        sized.alias("sized"),
        plus("client_errors", "d_4xx").alias("client_errors"),
        plus("server_errors", "d_5xx").alias("server_errors"),
    )
    summary_path = os.path.join(state_dir, "summary", f"run_id={run_id}")
    merged.write.parquet(summary_path)

    newest = taken.agg(F.unix_micros(F.max("shipped_at")).alias("h")).first()["h"]
    high = max([t for t in (newest, last_high) if t is not None], default=None)
    _commit(spark, state_dir, run_no, run_id, high, False)
    return spark.read.parquet(summary_path).select(*SUMMARY_COLUMNS)


def compact_incremental_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Merge the stored state of all runs into one; return the summary, which stays the same.

    Later runs go on from the merged state. A merge that stops before its commit
    changes nothing, and merging again without new runs does nothing. Not to be run
    at the same time as `run_incremental_daily_traffic`.
    """
    commits = _commits(spark, state_dir)
    if len(commits) > 1:
        run_id, runs = uuid.uuid4().hex, [c["run_id"] for c in commits]
        _read_runs(spark, state_dir, "lines", runs).write.parquet(os.path.join(state_dir, "lines", f"run_id={run_id}"))
        pairs = _read_runs(spark, state_dir, "pairs", runs)
        # Few files for each date, and no date with very many clients in one task.
        pairs = pairs.repartition("timestamp", F.expr("pmod(xxhash64(client_ip), 8)"))
        pairs.write.partitionBy("timestamp").parquet(os.path.join(state_dir, "pairs", f"run_id={run_id}"))
        summary = spark.read.parquet(os.path.join(state_dir, "summary", f"run_id={runs[-1]}"))
        summary.write.parquet(os.path.join(state_dir, "summary", f"run_id={run_id}"))
        _commit(spark, state_dir, commits[-1]["run"] + 1, run_id, commits[-1]["high_water_us"], True)
    return read_summary(spark, state_dir)
