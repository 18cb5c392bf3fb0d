"""Line-level operators: de-duplicate deliveries, tokenize, split valid from rejected.

A log shipper may deliver the same line more than once under one line_id; a
line is one distinct line_id. Every operator filters and projects before it
removes re-delivered copies, so the de-duplication shuffle carries only the
columns that are still needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.tokens import is_valid_line, token_count, tokenize


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id with its log_file, line_no and value exactly as stored."""
    return lines.select("line_id", "log_file", "line_no", "value").dropDuplicates(["line_id"])


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per token of every line: line_id, position (0-based), token.

    Tokens come from splitting at every single space with empty tokens kept,
    so joining a line's tokens with single spaces gives the line back.
    """
    return (
        lines.select("line_id", "value")
        .dropDuplicates(["line_id"])
        .select("line_id", F.posexplode(tokenize("value")).alias("position", "token"))
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least ten tokens: line_id, value."""
    return lines.where(is_valid_line("value")).select("line_id", "value").dropDuplicates(
        ["line_id"]
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than ten tokens, with their token count, for quarantine."""
    return (
        lines.where(~is_valid_line("value"))
        .select("line_id", "log_file", "line_no", "value", token_count("value").alias("token_count"))
        .dropDuplicates(["line_id"])
    )


def rejected_line_count(lines: DataFrame) -> DataFrame:
    """One row: rejected_lines, the number of distinct lines with fewer than ten tokens."""
    return lines.where(~is_valid_line("value")).agg(
        F.count_distinct("line_id").alias("rejected_lines")
    )
