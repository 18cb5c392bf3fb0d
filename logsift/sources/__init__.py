"""Input readers: shipped log lines, text logs, CSV export lines, request tables."""

from logsift.sources.access_log import read_access_lines, read_log_listing, read_log_text

__all__ = [
    "read_access_lines",
    "read_log_listing",
    "read_log_text",
]
