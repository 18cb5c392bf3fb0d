"""Column expressions that read a raw request-log line by token position.

A line is split at every single space character and empty tokens are kept,
so a doubled space shifts every later field by one. Nothing here calls
Python per row: every helper returns a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.schema import MIN_TOKENS

# Token positions (0-based) of the request fields in Common Log Format.
CLIENT_IP_TOKEN = 0
DATE_TOKEN = 3
OFFSET_TOKEN = 4
METHOD_TOKEN = 5
ENDPOINT_TOKEN = 6
STATUS_TOKEN = 8
SIZE_TOKEN = 9

# The date token without its leading bracket, dd/MMM/yyyy:HH:mm:ss, is readable
# when it has exactly this shape: day 01-31, three letters, four-digit year,
# hour 00-23, minute and second 00-59.
LOG_DATE_SHAPE = (
    r"\A(0[1-9]|[12][0-9]|3[01])/[A-Za-z]{3}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
# Unsigned ASCII decimal; \z (not $) so a trailing carriage return fails.
UNSIGNED_DIGITS = r"\A[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def token_count(value: Column | str) -> Column:
    """Number of single-space-separated tokens, empty ones included.

    Counted as spaces + 1 without building the token array, so the validity
    filter stays a cheap byte scan (a space is one byte in UTF-8, so the
    byte lengths differ by exactly the number of spaces). A NULL line counts
    as 0 tokens.
    """
    v = _c(value)
    spaces = F.octet_length(v) - F.octet_length(F.replace(v, F.lit(" "), F.lit("")))
    return F.coalesce(spaces + 1, F.lit(0)).cast("int")


def is_valid_line(value: Column | str) -> Column:
    """True when the line has at least ten tokens (the only validity rule)."""
    return token_count(value) >= F.lit(MIN_TOKENS)


def tokenize(value: Column | str, limit: int = -1) -> Column:
    """All tokens of a line; `limit` > 0 keeps the rest of the line in the last one."""
    return F.split(_c(value), " ", limit)


def leading_tokens(value: Column | str) -> Column:
    """Tokens 0..9 exactly; the remainder of the line lands in token 10."""
    return tokenize(value, MIN_TOKENS + 1)


def token(tokens: Column, position: int) -> Column:
    """Token at a 0-based position, NULL when the line is shorter."""
    return F.get(tokens, position)


def drop_first_char(text: Column) -> Column:
    """The text without its first character (bracket of the date, quote of the method)."""
    return F.substring(text, 2, 2147483647)


def unsigned_bigint(text: Column) -> Column:
    """ASCII digits as a 64-bit number; anything else, or an overflow, gives NULL.

    `try_cast` alone would accept signs, surrounding whitespace and a
    trailing carriage return, so the digit test comes first.
    """
    return F.when(text.rlike(UNSIGNED_DIGITS), text.try_cast("bigint"))


# English three-letter month names (matched in any letter case), each with its number.
MONTH_NUMBERS = "jan01feb02mar03apr04may05jun06jul07aug08sep09oct10nov11dec12"


def _month(stamp: Column) -> Column:
    """The two digits of the stamp's month; no number for an unknown name."""
    at = F.instr(F.lit(MONTH_NUMBERS), F.lower(F.substring(stamp, 4, 3)))
    return F.when(at > 0, F.substring(F.lit(MONTH_NUMBERS), at + 3, 2))


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month.isin(4, 6, 9, 11), F.lit(30))
        .when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .otherwise(F.lit(31))
    )


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date for integer parts, or NULL when they name no calendar date (year 1 or later)."""
    ok = F.coalesce((month >= 1) & (month <= 12) & (year >= 1) & (day >= 1), F.lit(False))
    return F.when(ok, F.when(day <= _days_in_month(year, month), F.make_date(year, month, day)))


def log_date(stamp: Column) -> Column:
    """Calendar date of a `dd/MMM/yyyy:HH:mm:ss` stamp as written; NULL otherwise.

    The time of day must be valid but is dropped, and no zone conversion is
    made. Month names match in any letter case; impossible dates (31/Apr,
    29/Feb of a common year), year 0000 and hours past 23 give NULL. The cast
    reads plain yyyy-MM-dd text, so the result does not depend on the
    session's time zone or date-parser settings.
    """
    year = F.substring(stamp, 8, 4)
    written = F.concat(year, F.lit("-"), _month(stamp), F.lit("-"), F.substring(stamp, 1, 2))
    return F.when(stamp.rlike(LOG_DATE_SHAPE) & (year != "0000"), written.try_cast("date"))


def log_hour(stamp: Column) -> Column:
    """Hour of day as written in a well-formed stamp (the two digits after the first colon)."""
    return F.when(
        stamp.rlike(LOG_DATE_SHAPE), F.substring(stamp, 13, 2).cast("int")
    )


# A UTC offset token as written after the stamp: sign, hhmm up to 1800, closing bracket.
OFFSET_SHAPE = r"\A[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)\]\z"


def log_instant(stamp: Column, offset_token: Column) -> Column:
    """The request's instant: the stamp read with its UTC offset; NULL unless both are well-formed."""
    zone = F.concat(F.substring(offset_token, 1, 3), F.lit(":"), F.substring(offset_token, 4, 2))
    parts = [F.substring(stamp, pos, 2).try_cast("int") for pos in (13, 16, 19)]
    return F.when(
        log_date(stamp).isNotNull() & offset_token.rlike(OFFSET_SHAPE),
        F.make_timestamp(
            F.substring(stamp, 8, 4).try_cast("int"),
            _month(stamp).try_cast("int"),
            F.substring(stamp, 1, 2).try_cast("int"),
            parts[0],
            parts[1],
            parts[2].cast("decimal(16,6)"),
            zone,
        ),
    )


# Any UTC offset that a clock can show: sign, hh 00-23, mm 00-59, closing bracket.
CLOCK_OFFSET_SHAPE = r"\A[+-]([01][0-9]|2[0-3])[0-5][0-9]\]\z"


def log_second(stamp: Column, offset_token: Column) -> Column:
    """The request's time in seconds since 1970 UTC; NULL unless stamp and offset are well-formed."""

    def digits(text: Column, at: int) -> Column:
        return F.substring(text, at, 2).try_cast("int")

    clock = digits(stamp, 13) * 3600 + digits(stamp, 16) * 60 + digits(stamp, 19)
    offset = digits(offset_token, 2) * 3600 + digits(offset_token, 4) * 60
    ahead = F.when(F.substring(offset_token, 1, 1) == "-", -offset).otherwise(offset)
    return F.when(
        offset_token.rlike(CLOCK_OFFSET_SHAPE),
        F.unix_date(log_date(stamp)).cast("bigint") * 86400 + clock - ahead,
    )
