"""Token counts of whole texts by a two-tier lookup of piece lengths."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.encoding import PIECE, TokenCounter, slices
from logsift.llm.tables import read_table
from logsift.llm.worker_memory import kept_by_worker

SAMPLE_ROWS = 4_000
SAMPLE_TASKS = 8
FREQUENT = 4_096
TOKEN_LIMIT = 512


def frequent_pieces(rows: DataFrame, text: str) -> list[str]:
    """Pieces that are common in a sample of about SAMPLE_ROWS rows: at most FREQUENT from each of SAMPLE_TASKS tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                for lo, hi in slices(value):
                    seen.update(PIECE.findall(value, lo, hi))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in seen.most_common(FREQUENT)], pa.string())], ["piece"])

    share = min(1.0, SAMPLE_ROWS / max(rows.count(), 1))
    sample = rows.select(text).dropna().sample(share, seed=5).coalesce(SAMPLE_TASKS)
    return sorted({row.piece for row in sample.mapInArrow(count, "piece string").collect()})


@kept_by_worker
def _counter(definition: str, pieces: tuple[str, ...], lengths: tuple[int, ...]) -> TokenCounter:
    """One counter, with its cache, for all tasks of a Python worker."""
    return TokenCounter(definition, dict(zip(pieces, lengths, strict=True)))


def count_tokens(rows: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """`rows` with `n_bytes` (UTF-8) and `n_tokens` in place of the column `text`.

    `tokenizer_file` holds a byte-level byte-pair tokenizer as JSON. The lengths
    of frequent pieces are sent to every executor in a small table; a worker
    encodes any other piece once and remembers its length, so that no piece is
    ever shuffled. The counts are those of the tokenizer library, without tokens
    that it would add around a text. Null and empty texts have none. The other
    columns must not be called n_bytes or n_tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    pieces = frequent_pieces(rows, text)
    encode = TokenCounter(definition, {}).encode
    known = rows.sparkSession.sparkContext.broadcast((definition, tuple(pieces), tuple(map(encode, pieces))))
    others = [c for c in rows.columns if c != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*known.value)
        for batch in batches:
            texts = [value.as_py() or "" for value in batch.column(len(others))]
            sizes = [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(map(counter.count, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *sizes], [*others, "n_bytes", "n_tokens"])

    schema = T.StructType([*rows.select(*others).schema, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.select(*others, text).mapInArrow(count, schema)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it has more than 512 tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(rows, file).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
