"""Built-in Spark column expressions for request-log and CSV parsing."""
from logsift.functions.requests import (
    STATIC_ASSET_SUFFIXES,
    WEEKDAY_NAMES,
    day_name,
    day_of_week,
    is_client_error,
    is_server_error,
    is_static_asset,
    names_a_file,
    server_of,
)
from logsift.functions.tokens import (
    drop_first_char,
    is_valid_line,
    leading_tokens,
    log_date,
    log_hour,
    token,
    token_count,
    tokenize,
    unsigned_bigint,
)

__all__ = [
    "STATIC_ASSET_SUFFIXES",
    "WEEKDAY_NAMES",
    "day_name",
    "day_of_week",
    "drop_first_char",
    "is_client_error",
    "is_server_error",
    "is_static_asset",
    "is_valid_line",
    "leading_tokens",
    "log_date",
    "log_hour",
    "names_a_file",
    "server_of",
    "token",
    "token_count",
    "tokenize",
    "unsigned_bigint",
]
