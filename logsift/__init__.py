"""Request-log analytics on Spark.

Parse raw web-server request-log lines into a typed request table, account for
malformed input, answer traffic questions (busiest clients and endpoints,
distinct clients and days, response sizes, client errors by weekday), clean
CSV exports of the request table and load them into a typed table, in batch,
incrementally or as a stream. Every operator is a DataFrame function built
from built-in Spark expressions.
"""

__version__ = "0.1.0"
