"""Column expressions over parsed requests: assets, files, errors, weekdays, servers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Endpoint suffixes treated as static assets. Lower case only and matched at the
# very end of the endpoint, query string included, so /a.js?v=2 and /a.JPG are
# not assets.
STATIC_ASSET_SUFFIXES = (".jpg", ".png", ".css", ".js", ".ico")

# An endpoint names a file when the path before any ? or # ends in a dot and
# one or more ASCII letters or digits, in any case.
NAMES_A_FILE = r"^[^?#]*[.][A-Za-z0-9]+([?#]|\z)"

# Full English weekday names, Sunday first (Spark's dayofweek numbers 1..7).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
UNKNOWN_DAY = "Unknown"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_static_asset(endpoint: Column | str) -> Column:
    """True for endpoints ending exactly in a static-asset suffix; NULL for NULL."""
    e = _c(endpoint)
    cond = None
    for suffix in STATIC_ASSET_SUFFIXES:
        test = e.endswith(suffix)
        cond = test if cond is None else (cond | test)
    return cond


def names_a_file(endpoint: Column | str) -> Column:
    """True when the endpoint's path names a file of any extension."""
    return _c(endpoint).rlike(NAMES_A_FILE)


def is_client_error(status: Column | str) -> Column:
    """Status 400..499; NULL status is not an error (false)."""
    return F.coalesce(_c(status).between(400, 499), F.lit(False))


def is_server_error(status: Column | str) -> Column:
    """Status 500..599; NULL status is not an error (false)."""
    return F.coalesce(_c(status).between(500, 599), F.lit(False))


def day_of_week(date: Column | str) -> Column:
    """Weekday number, 1 = Sunday .. 7 = Saturday; NULL for a NULL date."""
    return F.dayofweek(_c(date))


def day_name(date: Column | str) -> Column:
    """Full English weekday name, or 'Unknown' for a NULL date (no locale or formatter)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    d = _c(date)
    return F.when(d.isNull(), F.lit(UNKNOWN_DAY)).otherwise(F.get(names, F.dayofweek(d) - 1))


def server_of(log_file: Column | str) -> Column:
    """Name of the directory holding the file: the path segment before the file name."""
    return F.try_element_at(F.split(_c(log_file), "/"), F.lit(-2))
