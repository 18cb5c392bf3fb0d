"""Pack tokenised documents into sequences of fixed capacity with little left over."""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.encoding import word_encoder
from logsift.llm.ranks import numbered
from logsift.llm.tables import read_table, saved

CAPACITY = 4096
END_ID = 1


def cut_into_pieces(rows: DataFrame, tokenizer_file: str, text: str = "text", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise each text, end it with `end_id` and cut what is longer than `capacity`.

    One row for each piece: the other columns of `rows`, `piece` (0, 1, ...),
    `start` (the document's tokens before it), `length` and `ids_crc32`, the
    checksum of its token ids as little-endian 32-bit numbers. All pieces but a
    document's last are full. A null or empty text is one piece of one token.
    `tokenizer_file` holds a tokenizer, as JSON, that drops white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in rows.columns if c != text]
    names = ["piece", "start", "length", "ids_crc32"]
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition.value).encode
        for batch in batches:
            found: list[tuple[int, int, int, int, int]] = []
            for row, value in enumerate(batch.column(len(others)).cast(pa.large_binary())):
                ids = encode(value.as_py() or b"") + end
                for k, lo in enumerate(range(0, len(ids), step)):
                    part = ids[lo : lo + step]
                    found.append((row, k, k * capacity, len(part) // 4, zlib.crc32(part)))
            columns = np.array(found, np.int64).reshape(-1, 5).T
            kept = batch.select(range(len(others))).take(pa.array(columns[0]))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(columns[1], pa.int32()), *map(pa.array, columns[2:])], [*others, *names])

    kinds = [T.IntegerType(), T.LongType(), T.LongType(), T.LongType()]
    schema = T.StructType([*rows.select(*others).schema, *(T.StructField(n, k) for n, k in zip(names, kinds, strict=True))])
    return rows.select(*others, text).mapInArrow(cut, schema)


class Run(NamedTuple):
    """Pieces of one length, by rank, that fill the same place in consecutive sequences."""

    length: int
    rank: int  # of the first piece
    sequence: int  # of the first piece
    each: int  # pieces in a sequence
    offset: int  # of a sequence's first piece


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Where the pieces go, given only how many there are of each length.

    At most two pieces above a third of the capacity fit in one sequence. From the
    longest on, each of these is matched with the longest other one that fits.
    The shorter pieces then go, from the longest on, into the smallest gap that
    holds them. Sequences with equal gaps are handled together, so the work is
    bounded by the capacity, whatever the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    ranks = dict.fromkeys(left, 0)
    runs: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: first sequence and number of sequences
    open_gaps: list[int] = []
    sequences = 0

    def put(length: int, sequence: int, many: int, each: int, gap: int) -> None:
        """`each` pieces into each of `many` sequences that have this gap."""
        runs.append(Run(length, ranks[length], sequence, each, capacity - gap))
        ranks[length] += many * each
        left[length] -= many * each
        add_gap(gap - each * length, sequence, many)

    def add_gap(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((sequence, many))

    def take_gap(gap: int) -> tuple[int, int]:
        found = gaps[gap].pop()
        if not gaps[gap]:
            del gaps[gap]
            open_gaps.remove(gap)
        return found

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            fits = next((n for n in reversed(large[: bisect_left(large, capacity - length + 1)]) if n <= length and left[n] > (n == length)), None)
            many = left[length] if fits is None else left[length] // 2 if fits == length else min(left[length], left[fits])
            put(length, sequences, many, 1, capacity)
            if fits is not None:
                take_gap(capacity - length)
                put(fits, sequences, many, 1, capacity - length)
            sequences += many

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(open_gaps, length)
            if k < len(open_gaps):
                gap = open_gaps[k]
                first, many = take_gap(gap)
            else:
                gap, first, many = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += many
            each = min(gap // length, left[length])
            used = min(many, left[length] // each)
            put(length, first, used, each, gap)
            if gap == capacity and used < many:  # the last new sequence gets what remains
                put(length, first + used, 1, left[length], gap)
            else:
                add_gap(gap, first + used, many - used)
    return runs


def pack_pieces(pieces: DataFrame, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset`, the place of each piece in its sequence.

    `pieces` has the columns `piece` and `length` (1 to `capacity`, never null).
    Only the number of pieces of each length reaches the driver; every piece then
    finds its place by its rank among those of its length. Sequences have no gaps
    before their end. Rows that repeat a key are packed one by one; an empty table
    gives an empty result. Columns that begin with an underscore are reserved.
    """
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = np.array(sorted(plan_sequences(counts, capacity)) or [[0] * 5], np.int64)
    buckets = math.isqrt(sum(counts.values())) // 16 + 1
    drawn = pieces.withColumn("_draw", F.xxhash64(key, "piece")).withColumn("_bucket", F.pmod("_draw", F.lit(buckets)))
    ranked = numbered(drawn, ["length"], "_bucket", ["_draw", key, "piece"], "_rank")
    first_run = np.searchsorted(plan[:, 0], np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            runs = plan[first_run[n] : first_run[n + 1]]
            run = runs[np.searchsorted(runs[:, 1], ranks[rows], "right") - 1]
            sequence, place = np.divmod(ranks[rows] - run[:, 1], run[:, 3])
            out[rows] = np.stack([run[:, 2] + sequence, run[:, 4] + place * n], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*")


def pack_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as pieces placed in sequences of at most 4096 tokens (`cut_into_pieces`, `pack_pieces`)."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(saved(cut_into_pieces(documents.select(key, text), file, text), "token-pieces"), key)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
