"""Column expressions for the quoted fields that end a combined-format request line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line's end: quote, status, size, "referrer", "user agent", perhaps a carriage return.
# Inside the quotes a backslash and the character after it belong to the text.
QUOTED = r'"((?:[^"\\]|\\.)*+)"'
COMBINED_END = rf'(?s)" [^ "]+ [^ "]+ {QUOTED} {QUOTED}\r?\z'
REFERRER, USER_AGENT = 1, 2

# The host, with its port, of an address that starts with a scheme.
SITE = r"(?s)\A[A-Za-z0-9+.-]+://([^/?#]+)"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def is_combined(value: Column | str) -> Column:
    """True for lines that end in a referrer and a user agent."""
    return F.rlike(value, F.lit(COMBINED_END))


def quoted_field(value: Column | str, field: int) -> Column:
    """REFERRER or USER_AGENT of a combined-format line, exactly as written; else empty."""
    return F.regexp_extract(value, COMBINED_END, field)


def site_of(referrer: Column | str) -> Column:
    """The site of a full web address, A-Z in lower case; empty for anything else."""
    return F.translate(F.regexp_extract(referrer, SITE, 1), UPPER, UPPER.lower())
