"""Client addresses: busy address ranges, and pseudonyms for logs that are shared."""

from __future__ import annotations

import hashlib
import os
from ipaddress import IPv4Address, IPv6Address, ip_address, ip_network

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.tokens import is_valid_line

RANGES = {4: (32, 24, 16, 8), 6: (128, 64, 48, 32)}
LEAST_PERCENT = 1
PSEUDONYM_CHARS = 40
HASH_BLOCK = 64  # bytes


def packed(text: str | None) -> bytes | None:
    """The 4 or 16 bytes of an address; None if it is none."""
    try:
        address: IPv4Address | IPv6Address = ip_address(text or "")
    except ValueError:
        return None
    if isinstance(address, IPv6Address):
        if address.scope_id is not None:
            return None
        address = address.ipv4_mapped or address
    return address.packed


@F.arrow_udf(T.BinaryType())
def packed_addresses(addresses: pa.Array) -> pa.Array:
    return pa.array(map(packed, addresses.to_pylist()), pa.binary())


def _range_text(start: bytes, place: int) -> str:
    """The range at `place` of RANGES whose addresses begin with these bytes."""
    version = 4 if 8 * len(start) == RANGES[4][place] else 6
    return str(ip_network((start.ljust(4 if version == 4 else 16, b"\0"), RANGES[version][place])))


def busiest_address_ranges(requests: DataFrame, work_dir: str, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The address ranges that make `least_percent` of all requests without what narrower reported ranges explain.

    Returns address_range, requests (all in it) and remaining_requests (those in no narrower
    reported range). The requests are read once: how many each address sent is written
    below `work_dir`, and the ranges of each length are counted from that. At most
    100 / `least_percent` ranges are reported for each length, so they fit in every task.
    """
    spark = requests.sparkSession
    counts = requests.groupBy("client_ip").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(packed_addresses("client_ip").alias("address"), "n").where("address is not null")
    path = os.path.join(work_dir, "addresses")
    counts.write.parquet(path)
    clients = spark.read.schema(counts.schema).parquet(path).withColumn("left", F.col("n"))
    total = clients.agg(F.sum("n")).first()[0] or 0
    reported = []
    for place, (short, long) in enumerate(zip(*RANGES.values(), strict=True)):
        start = F.substring("address", F.lit(1), F.when(F.length("address") == 4, short // 8).otherwise(long // 8))
        sums = clients.groupBy(start.alias("start")).agg(F.sum("n").alias("requests"), F.sum("left").alias("remaining_requests"))
        found = sums.where((100 * F.col("remaining_requests") >= least_percent * total) & (F.col("remaining_requests") > 0)).collect()
        reported += [(_range_text(bytes(r.start), place), r.requests, r.remaining_requests) for r in found]
        if found:
            clients = clients.withColumn("left", F.when(start.isin([r.start for r in found]), 0).otherwise(F.col("left")))
    return spark.createDataFrame(reported, "address_range string, requests long, remaining_requests long")


def pseudonym(text: Column, key: bytes) -> Column:
    """A keyed hash (HMAC with SHA-256) of a text, as hexadecimal digits; without the key it can't be recomputed."""
    key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
    return F.substring(F.sha2(F.concat(outer, first), 256), 1, PSEUDONYM_CHARS)


def pseudonymize_log_lines(lines: DataFrame, key: bytes) -> DataFrame:
    """A copy of the log in which the first token of each line, the client's address, is a pseudonym.

    Equal addresses get equal pseudonyms wherever and whenever the key is the same. Lines of
    fewer than ten tokens are left out, as an address can be anywhere in them.
    """
    client = F.substring_index("value", " ", 1)
    rest = F.substr("value", F.length(client) + 1)
    return lines.where(is_valid_line("value")).withColumn("value", F.concat(pseudonym(client, key), rest)).distinct()
