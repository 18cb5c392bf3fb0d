"""Column names and types shared by every stage of the request-log workflow."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the parsed request table, in export order.
REQUEST_COLUMNS = ("client_ip", "timestamp", "method", "endpoint", "status_code", "response_size")

# The parsed request table as the parser produces it (numbers are 64-bit).
PARSED_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("client_ip", T.StringType()),
        T.StructField("timestamp", T.DateType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.LongType()),
        T.StructField("response_size", T.LongType()),
    ]
)

# The typed request table that loads append to (numbers are 32-bit).
REQUEST_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("client_ip", T.StringType()),
        T.StructField("timestamp", T.DateType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_size", T.IntegerType()),
    ]
)

# Column limits of the typed request table: VARCHAR(50), VARCHAR(10), INT.
CLIENT_IP_MAX_CHARS = 50
METHOD_MAX_CHARS = 10
INT_MIN = -2147483648
INT_MAX = 2147483647

# Schema of the raw line table delivered by the log shipper.
ACCESS_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("shipped_at", T.TimestampType()),
    ]
)

# A line needs at least this many space-separated tokens to be a request.
MIN_TOKENS = 10
