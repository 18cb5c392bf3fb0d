"""Turn raw log lines into typed request rows by token position.

Validity is only a token count: brackets, quotes, addresses and methods are
never checked, and tokens after the tenth are ignored, so both the common and
the combined log formats parse. A doubled space or a space inside the path
shifts later fields and the line still parses, as the positional rules say.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import tokens as tk

def parse_requests(
    lines: DataFrame,
    *,
    keep: Sequence[str] = (),
    dedupe: bool = True,
    with_hour: bool = False,
    with_instant: bool = False,
    with_second: bool = False,
) -> DataFrame:
    """One typed request per valid line.

    Columns: line_id, client_ip, timestamp (DATE as written in the log),
    method, endpoint, status_code, response_size, then any `keep` columns of
    the line table (e.g. log_file, line_no, shipped_at) and, with
    `with_hour`, the hour of day as written.

    With `with_instant`, also `instant`: the request time read with its UTC
    offset (token 4), NULL when either is malformed.

    `dedupe=False` skips removing re-delivered copies. Copies are identical
    rows, so answers that do not depend on multiplicity (distinct counts,
    minimum, maximum) are the same either way and save a shuffle.
    """
    toks = tk.leading_tokens("value")
    stamp = tk.drop_first_char(tk.token(F.col("_t"), tk.DATE_TOKEN))
    fields = [
        F.col("line_id"),
        tk.token(F.col("_t"), tk.CLIENT_IP_TOKEN).alias("client_ip"),
        tk.log_date(stamp).alias("timestamp"),
        tk.drop_first_char(tk.token(F.col("_t"), tk.METHOD_TOKEN)).alias("method"),
        tk.token(F.col("_t"), tk.ENDPOINT_TOKEN).alias("endpoint"),
        tk.unsigned_bigint(tk.token(F.col("_t"), tk.STATUS_TOKEN)).alias("status_code"),
        tk.unsigned_bigint(tk.token(F.col("_t"), tk.SIZE_TOKEN)).alias("response_size"),
        *[F.col(c) for c in keep],
    ]
    if with_hour:
        fields.append(tk.log_hour(stamp).alias("hour"))
    if with_instant:
        fields.append(
            tk.log_instant(stamp, tk.token(F.col("_t"), tk.OFFSET_TOKEN)).alias("instant")
        )
    if with_second:
        # As a generated column it is read once a line: filters on it don't split and read the line again.
        second = tk.log_second(stamp, tk.token(F.col("_t"), tk.OFFSET_TOKEN))
        fields.append(F.explode(F.array(second)).alias("second"))
    parsed = (
        lines.where(tk.is_valid_line("value"))
        .select("line_id", *keep, toks.alias("_t"))
        .select(*fields)
    )
    return parsed.dropDuplicates(["line_id"]) if dedupe else parsed


def parse_lines(lines: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Every line, valid or not: line_id, valid, the request fields, then `keep` columns.

    The request fields are NULL for lines with fewer than ten tokens. Copies
    are not removed; use `.distinct()` (copies are identical rows) or
    dropDuplicates(["line_id"]) on the columns that are still needed.
    """
    valid = tk.is_valid_line("value")
    stamp = tk.drop_first_char(tk.token(F.col("_t"), tk.DATE_TOKEN))
    return lines.select(
        "line_id", *keep, valid.alias("valid"), F.when(valid, tk.leading_tokens("value")).alias("_t")
    ).select(
        "line_id",
        "valid",
        tk.token(F.col("_t"), tk.CLIENT_IP_TOKEN).alias("client_ip"),
        tk.log_date(stamp).alias("timestamp"),
        tk.drop_first_char(tk.token(F.col("_t"), tk.METHOD_TOKEN)).alias("method"),
        tk.token(F.col("_t"), tk.ENDPOINT_TOKEN).alias("endpoint"),
        tk.unsigned_bigint(tk.token(F.col("_t"), tk.STATUS_TOKEN)).alias("status_code"),
        tk.unsigned_bigint(tk.token(F.col("_t"), tk.SIZE_TOKEN)).alias("response_size"),
        *[F.col(c) for c in keep],
    )


def parse_numeric_fields(lines: DataFrame) -> DataFrame:
    """line_id, status_code, response_size of every valid line."""
    return parse_requests(lines).select("line_id", "status_code", "response_size")


def parse_request_date(lines: DataFrame) -> DataFrame:
    """line_id and the calendar date written in each valid line."""
    return parse_requests(lines).select("line_id", "timestamp")
