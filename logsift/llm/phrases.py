"""Phrases whose words keep company more often than chance, counted by dynamic itemset counting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.byte_hashes import EXACT, Block, blocks, joined, mix, span_hashes, word_spans
from logsift.llm.tables import read_table, saved

SHARDS = 2
LONGEST = 3  # words
LEAST = 10  # occurrences
TOP = 2000
COVERED_PERCENT = 50
CELLS = 1 << 24  # of the filter that says which phrases are frequent so far; one byte each
BLOCK_BYTES = 4 << 20
_NEVER = 255

_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[65:91] += 32  # A-Z count as a-z
_CLEAN[9] = 32
_CLEAN[[ord(c) for c in ".,;:!?\v\f\r"]] = 10  # no phrase reaches across these


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(CELLS)).astype(np.int64)


def _single_spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words one after the other, each followed by one space, with their new starts and ends."""
    sizes = ends - starts + 1
    new_ends = np.cumsum(sizes)
    new_starts = new_ends - sizes
    picks = np.arange(new_ends[-1]) + np.repeat(starts - new_starts, sizes)
    out = data[np.minimum(picks, len(data) - 1)]
    out[new_ends - 1] = 32
    return out, new_starts, new_ends - 1


def _scan(step: int, shards: int, longest: int, frequent_since: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts, in each block of texts, the phrases that are due at this step.

    A phrase becomes active in the step after both phrases within it that are one
    word shorter have become frequent, and is counted for `shards` steps, which
    are all shards once.
    """
    names = ["lang", "size", "phrase", "times", "cell", "ends"]

    def rows(langs: pa.Array, size: int, phrases: pa.Array, times: np.ndarray, cells: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        columns = [langs, pa.array(np.full(len(phrases), size, np.int8)), phrases, pa.array(times.astype(np.int64))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(cells.astype(np.int32)), pa.array(ends.astype(np.int32))], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = frequent_since()
        for batch in batches:
            seeds = span_hashes_of(batch.column(0))
            for block in blocks(batch.column(1), BLOCK_BYTES):
                data = _CLEAN[block.data]
                starts, ends, first = word_spans(Block(block.row, data, block.offsets))
                if not len(starts):
                    continue
                row = np.repeat(np.arange(block.row, block.row + len(first) - 1), np.diff(first))
                part = np.cumsum(data == 10)[starts] + row  # grows with every row and every break
                words = mix(span_hashes(data, starts, ends) + seeds[row])
                text, starts, ends = _single_spaced(data, starts, ends)
                if step < shards:  # the empty phrase stands for the number of words
                    seen, times = np.unique(row, return_counts=True)
                    nothing = np.zeros(len(seen), np.int64)
                    yield rows(batch.column(0).take(pa.array(seen)), 0, pa.array([""] * len(seen)), times, nothing, nothing + shards)
                grams, active = words, np.zeros(len(words), np.int64)
                for size in range(1, longest + 1):
                    if size > 1:
                        reached = since[_cells(grams)].astype(np.int64)
                        active = np.maximum(reached[:-1], reached[1:]) + 1
                        active[part[: len(active)] != part[size - 1 :]] = _NEVER + 1
                        grams = mix(grams[:-1] * np.uint64(size) + mix(words[size - 1 :]))
                    due = np.flatnonzero((active <= step) & (step < active + shards))
                    if not len(due):
                        continue
                    found, at, times = np.unique(grams[due], return_index=True, return_counts=True)
                    at = due[at]
                    phrases = joined(text, starts[at], ends[at + size - 1])
                    yield rows(batch.column(0).take(pa.array(row[at])), size, phrases, times, _cells(found), active[at] + shards)

    return count


def span_hashes_of(column: pa.Array) -> np.ndarray:
    """A hash of each value of a text column."""
    found = [span_hashes(block.data, block.offsets[:-1], block.offsets[1:], EXACT) for block in blocks(column)]
    return mix(np.concatenate(found)) if found else np.empty(0, np.uint64)


def count_phrases(texts: DataFrame, longest: int = LONGEST, least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """Occurrences of every phrase of up to `longest` words that is found `least` times or more in its language.

    `texts` has the columns lang and text, lang without nulls. The texts are dealt
    into shards, which are scanned in turn, again and again. Counting of a longer
    phrase begins as soon as both phrases within it that are one word shorter are
    frequent, and ends after one full cycle, so every count is exact. Which phrases
    are frequent is sent to the scans as a table of CELLS bytes; two phrases that
    share a cell cost a needless count, never a missing one.

    Returns lang, size (in words), phrase (lower case, single spaces) and times; the
    row of size 0 holds the number of all words of a language.
    """
    context = texts.sparkSession.sparkContext
    dealt = texts.select("lang", "text").where("text is not null").withColumn("shard", F.expr(f"monotonically_increasing_id() % {shards}"))
    dealt = saved(dealt, "phrase-shards", by="shard")
    since = np.full(CELLS, _NEVER, np.uint8)
    counts, step, last_change = None, 0, -1
    while step <= last_change + shards:
        known = context.broadcast(since)
        scan = _scan(step, shards, longest, lambda known=known: known.value)
        new = dealt.where(F.col("shard") == step % shards).select("lang", "text")
        new = new.mapInArrow(scan, "lang string, size byte, phrase string, times long, cell int, ends int").withColumn("known", F.lit(False))
        rows = new if counts is None else new.union(counts)
        rows = rows.groupBy("lang", "size", "phrase").agg(
            F.sum("times").alias("times"), F.min("cell").alias("cell"), F.max("ends").alias("ends"), F.max("known").alias("was_known")
        )
        frequent = F.col("times") >= least
        rows = saved(rows.where(frequent | (F.col("size") == 0) | (F.col("ends") > step + 1)), "phrase-counts")
        fresh = rows.where(frequent & ~F.col("was_known") & F.col("size").between(1, longest - 1)).select("cell").distinct().toArrow()
        cells = fresh["cell"].to_numpy()
        cells = cells[since[cells] == _NEVER]
        if len(cells):
            since = since.copy()
            since[cells] = last_change = step
        counts = rows.select("lang", "size", "phrase", "times", "cell", "ends", frequent.alias("known"))
        known.unpersist()
        step += 1
    return counts.where((F.col("times") >= least) | (F.col("size") == 0)).select("lang", "size", "phrase", "times")


def collocations(texts: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The `top` phrases of each language whose parts are found together most often for how common they are.

    `texts` has the columns lang and text. Words are runs of characters between
    spaces and tabs, in lower case (A-Z only); phrases don't reach across
    punctuation or line breaks. A phrase of `a` occurrences that falls into parts of
    `l` and `r` scores 1,000,000 a² / (l r), rounded down, at its weakest cut, the
    earliest of equal ones. A phrase is left out when a longer one accounts for
    COVERED_PERCENT of its occurrences or more. Equal scores are ordered by `a`, then
    by phrase. Null texts have no words; a null language is the language `und`.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = saved(count_phrases(texts, longest, least, shards), "frequent-phrases")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))

    cut = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cut = cut.withColumn("first", F.expr("array_join(slice(words, 1, k), ' ')")).withColumn("rest", F.expr("array_join(slice(words, k + 1, size - k), ' ')"))
    one = counts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    other = counts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    cut = cut.join(one, ["lang", "first"]).join(other, ["lang", "rest"])
    a, l, r = (f"cast({c} as decimal(15, 0))" for c in "alr")
    weakest = F.min(F.struct(F.expr(f"({a} * {a} * 1000000) div ({l} * {r})").alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    parts = "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    longer = phrases.where("size > 2").select("lang", F.explode(F.expr(parts)).alias("phrase"), F.col("a").alias("longer"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    scored = scored.join(covered, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {COVERED_PERCENT} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
