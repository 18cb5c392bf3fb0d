"""Structured Streaming jobs over log lines as they arrive.

Every job reads delivered lines from a folder of Parquet files (new files
are new deliveries), removes re-delivered copies with stateful
de-duplication on line_id, parses with the same positional rules as the
batch jobs and keeps its progress and state in a checkpoint folder, so a
stop and restart resumes without loss or duplicates.

* Ingest and quarantine append to Parquet file sinks, which commit each
  micro-batch exactly once.
* Running aggregates (top clients, errors per weekday, size statistics,
  daily traffic) keep their counts in streaming state and write, per
  micro-batch, a small snapshot of the answer (at most one row per group of
  the answer, e.g. ten clients) to a new folder; readers take the newest.

The de-duplication state holds every line_id seen, because a copy may be
re-delivered at any time and no line may be dropped for lateness. Unless the
session names another state store, it is kept on disk by RocksDB, not in memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions.requests import day_name, day_of_week, is_client_error
from logsift.operators.lines import rejected_lines
from logsift.operators.parse import parse_requests
from logsift.schema import ACCESS_LINE_SCHEMA
from logsift.sources.access_log import LINE_COLUMNS

DEFAULT_TRIGGER: Mapping[str, object] = {"availableNow": True}
# A request is late for its date from 00:00 UTC of the fourth day after it.
LATENESS_DAYS = 4

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _keep_state_on_disk(spark: SparkSession) -> None:
    """Use RocksDB for state, unless the session already names a state store."""
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB)


def read_line_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivered log lines as a stream from a folder of Parquet files."""
    reader = spark.readStream.schema(ACCESS_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(*LINE_COLUMNS)


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger) -> StreamingQuery:
    _keep_state_on_disk(df.sparkSession)
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_ingest(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: Mapping[str, object] = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Start the ingest: requests to out_dir/requests, rejected lines to out_dir/quarantine.

    Requests carry the parsed fields plus log_file and line_no; each
    distinct line_id is written once however often it is delivered.
    """
    requests = parse_requests(lines, keep=("log_file", "line_no"))
    return [
        _file_sink(
            requests,
            os.path.join(out_dir, "requests"),
            os.path.join(checkpoint_dir, "requests"),
            trigger,
        ),
        _file_sink(
            rejected_lines(lines),
            os.path.join(out_dir, "quarantine"),
            os.path.join(checkpoint_dir, "quarantine"),
            trigger,
        ),
    ]


def _snapshot_sink(
    result: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger,
    answer: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Write answer(current complete result) per micro-batch to out_dir/batch=<id>/attempt=<uuid>."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(out_dir, f"batch={batch_id:012d}", f"attempt={uuid.uuid4().hex}")
        answer(batch).write.parquet(target)

    _keep_state_on_disk(result.sparkSession)
    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest answer written by a snapshot sink (one attempt of the newest batch)."""
    snaps = spark.read.parquet(out_dir)
    latest = snaps.agg(F.max("batch").alias("b")).first()["b"]
    if latest is None:
        return snaps.drop("batch", "attempt")
    newest = snaps.where(F.col("batch") == latest)
    attempt = newest.agg(F.min("attempt").alias("a")).first()["a"]
    return newest.where(F.col("attempt") == attempt).drop("batch", "attempt")


def _requests(lines: DataFrame, keep=()) -> DataFrame:
    return parse_requests(lines, keep=keep)


def start_top_clients(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, n: int = 10,
    trigger: Mapping[str, object] = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Running request counts per client; each snapshot holds the current top n."""
    counts = _requests(lines).groupBy("client_ip").agg(F.count(F.lit(1)).alias("count"))

    def top(batch: DataFrame) -> DataFrame:
        return batch.orderBy(F.col("count").desc(), F.col("client_ip").asc()).limit(n)

    return _snapshot_sink(counts, out_dir, checkpoint_dir, trigger, top)


def start_client_errors_by_weekday(
    lines: DataFrame, out_dir: str, checkpoint_dir: str,
    trigger: Mapping[str, object] = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Running client-error counts per weekday (NULL date as (NULL, 'Unknown'))."""
    counts = (
        _requests(lines)
        .where(is_client_error("status_code"))
        .groupBy(day_of_week("timestamp").alias("day_of_week"), day_name("timestamp").alias("day_name"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _snapshot_sink(counts, out_dir, checkpoint_dir, trigger, lambda b: b)


def start_response_size_stats(
    lines: DataFrame, out_dir: str, checkpoint_dir: str,
    trigger: Mapping[str, object] = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Running total, largest, smallest and mean response size."""
    s = F.col("response_size")
    stats = _requests(lines).agg(
        F.sum(s).alias("total_data"),
        F.max(s).alias("max_data"),
        F.min(s).alias("min_data"),
        F.avg(s).alias("avg_data"),
    )
    return _snapshot_sink(stats, out_dir, checkpoint_dir, trigger, lambda b: b)


def deadline_of(date_col: str = "timestamp") -> Column:
    """00:00 UTC of the date plus the lateness allowance, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.date_add(F.col(date_col), LATENESS_DAYS)) * 86400)


def late_for_date(date_col: str = "timestamp", shipped_col: str = "shipped_at") -> Column:
    """True when the line shipped at or after its date's deadline."""
    return F.col(shipped_col) >= deadline_of(date_col)


def start_daily_traffic(
    lines: DataFrame, out_dir: str, checkpoint_dir: str,
    trigger: Mapping[str, object] = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Per-date requests and bytes of on-time requests, with late requests counted apart.

    Writes two outputs below out_dir:

    * snapshots/: per micro-batch, every date's current row (on-time requests
      and bytes, late requests) with a closed flag;
    * closed/: each date once, in the micro-batch where it closes, i.e. when
      the stream has seen a line shipped at or after the date's deadline.

    Lines of a closed date that arrive later are still counted in the
    snapshots, as late or on time by their own shipped_at, so the final
    answer does not depend on arrival order.
    """
    requests = _requests(lines, keep=("shipped_at",)).where(F.col("timestamp").isNotNull())
    late = late_for_date()
    per_day = requests.groupBy("timestamp").agg(
        F.count_if(~late).alias("requests"),
        F.sum(F.when(~late, F.col("response_size"))).alias("total_bytes"),
        F.count_if(late).alias("late_requests"),
        F.max("shipped_at").alias("last_shipped_at"),
    )
    snapshots = os.path.join(out_dir, "snapshots")
    closed_dir = os.path.join(out_dir, "closed")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One row per date, so this window over the whole snapshot stays small.
        seen_until = F.max("last_shipped_at").over(Window.partitionBy())
        snap = batch.select(
            "timestamp",
            "requests",
            "total_bytes",
            "late_requests",
            (seen_until >= deadline_of()).alias("closed"),
        )
        attempt = f"attempt={uuid.uuid4().hex}"
        target = os.path.join(snapshots, f"batch={batch_id:012d}", attempt)
        snap.write.parquet(target)
        current = spark.read.parquet(target)
        previous = _snapshot_before(spark, snapshots, batch_id)
        newly = current.where("closed")
        if previous is not None:
            newly = newly.join(previous.where("closed").select("timestamp"), "timestamp", "left_anti")
        newly.drop("closed").write.parquet(
            os.path.join(closed_dir, f"batch={batch_id:012d}", attempt)
        )

    _keep_state_on_disk(lines.sparkSession)
    return (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def _one_attempt_per_batch(df: DataFrame) -> DataFrame:
    first = df.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return df.join(first, ["batch", "attempt"], "left_semi")


def _snapshot_before(spark: SparkSession, snapshots: str, batch_id: int) -> DataFrame | None:
    """The newest snapshot written by an earlier micro-batch, if any."""
    try:
        snaps = spark.read.parquet(snapshots).where(F.col("batch") < batch_id)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing written yet
            return None
        raise
    latest = snaps.agg(F.max("batch").alias("b")).first()["b"]
    if latest is None:
        return None
    return _one_attempt_per_batch(snaps.where(F.col("batch") == latest)).drop("batch", "attempt")


def read_closed_dates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Dates in the order they closed: the row each date had when it was emitted."""
    closed = spark.read.parquet(os.path.join(out_dir, "closed"))
    return _one_attempt_per_batch(closed).drop("attempt")


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for queries started with an availableNow trigger to finish; re-raise failures."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_daily_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest daily-traffic answer: dates with at least one on-time request."""
    return (
        read_latest_snapshot(spark, os.path.join(out_dir, "snapshots"))
        .where(F.col("requests") > 0)
        .select("timestamp", "requests", "total_bytes", "late_requests")
    )
