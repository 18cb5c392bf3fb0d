"""Quality rules whose cutoffs are certified on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.byte_hashes import EXACT, Block, blocks, mix, shingle_hashes, span_hashes, word_spans
from logsift.llm.tables import filled_key, read_table, saved

WINDOW_WORDS = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_lower")
#: Each rule's signal, from 0 to 1; higher is worse.
SIGNALS = {
    "symbols": "least(n_symbols / n_words, 1)",
    "unusual_letters": "1 - n_lower / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}
#: Cutoffs that are tried, from lenient to strict.
CUTOFFS = tuple(round(1 - k / 20, 2) for k in range(1, 20))

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LOWER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _block_counts(block: Block) -> dict[str, np.ndarray]:
    data, offsets = block.data, block.offsets
    starts, ends, first = word_spans(block)
    rows = len(offsets) - 1
    solid = np.zeros(len(data) + 1, np.int8)
    solid[starts] = 1
    solid[ends] -= 1  # where a word ends, the next one may begin in another row
    inside = np.cumsum(solid[:-1], dtype=np.int8).astype(bool)
    out = {
        "n_words": np.diff(first),
        "word_chars": _per_row(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_row(_SYMBOL[data], offsets),
        "n_lower": _per_row(_LOWER[data], offsets),
    }

    newline = np.flatnonzero(data == 10)
    line_row = np.concatenate([np.arange(rows), np.searchsorted(offsets, newline, "right") - 1])
    begin = np.concatenate([offsets[:-1], newline + 1])
    order = np.lexsort((begin, line_row))
    line_row, begin = line_row[order], begin[order]
    last = np.append(line_row[1:] != line_row[:-1], True)
    end = np.where(last, offsets[line_row + 1], np.append(begin[1:], 0) - 1)
    worded = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    line_row = line_row[worded]
    lines = span_hashes(data, begin[worded], end[worded], EXACT) + mix(line_row)
    out["n_lines"] = np.bincount(line_row, minlength=rows)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(line_row[np.unique(lines, return_index=True)[1]], minlength=rows)

    repeated = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= WINDOW_WORDS:
        word_row = np.repeat(np.arange(rows), out["n_words"])
        windows = shingle_hashes(span_hashes(data, starts, ends, EXACT), WINDOW_WORDS)
        at = np.flatnonzero(word_row[: len(windows)] == word_row[WINDOW_WORDS - 1 :])
        _, same, times = np.unique(windows[at] + mix(word_row[at]), return_inverse=True, return_counts=True)
        at = at[times[same] > 1]
        np.add.at(repeated, at, 1)
        np.subtract.at(repeated, at + WINDOW_WORDS, 1)
    out["n_repeat_words"] = _per_row(np.cumsum(repeated)[:-1] > 0, first)
    return out


def text_counts(rows: DataFrame, text: str = "text") -> DataFrame:
    """`rows` with the counts that the rules use in place of the column `text`.

    Words are runs of anything but ASCII white space; `word_chars` counts their
    code points, `n_symbols` the characters # * $ % & | < >, `n_lower` the letters
    a to z. `n_lines` are the lines with a word, `n_dup_lines` those equal to an
    earlier one; `n_repeat_words` are the words inside windows of eight words
    that occur twice or more in the text. A null text counts as empty. The other
    columns must not bear the names in COUNTS.
    """
    others = [c for c in rows.columns if c != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(len(others))):
                counts = _block_counts(block)
                kept = batch.slice(block.row, len(block.offsets) - 1).columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(counts[c], pa.int64()) for c in COUNTS)], [*others, *COUNTS])

    schema = T.StructType([*rows.select(*others).schema, *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return rows.select(*others, text).mapInArrow(count, schema)


def at_most(k: int, n: int, p: float) -> float:
    """The chance of k or fewer successes in n trials of chance p each."""
    if k >= n * p:
        return 1.0  # not small, and of no use as evidence
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(total, 1.0)


def certified_cutoffs(labelled: DataFrame, stratum: str, good: str, max_false: float = 0.05, error: float = 0.05) -> DataFrame:
    """For each stratum and rule, the strictest cutoff that provably spares good documents.

    `labelled` holds the signals, a stratum that is never null and whether the
    document is good. With probability 1 - error, for all strata at once, the
    rules together reject at most the share `max_false` of a stratum's good
    documents: each rule gets an equal part of that share, the error is divided
    among all pairs of stratum and rule, and for each pair the cutoffs are tested
    from lenient to strict with the exact binomial bound, up to the first that
    fails. Strata with too little evidence get no cutoff. Columns: stratum, rule,
    cutoff.
    """
    share = max_false / len(SIGNALS)
    signals = F.explode(F.array(*(F.struct(F.lit(s).alias("rule"), F.col(s).alias("signal")) for s in SIGNALS)))
    false = [F.sum((F.col("s.signal") > c).cast("long")).alias(str(k)) for k, c in enumerate(CUTOFFS)]
    counted = labelled.where(good).select(stratum, signals.alias("s")).groupBy(stratum, "s.rule").agg(F.count(F.lit(1)).alias("n"), *false)
    pairs = F.count(F.lit(1)).over(Window.partitionBy())

    @F.pandas_udf("double")
    def strictest(n: pd.Series, tests: pd.Series, false: pd.Series) -> pd.Series:
        found = []
        for size, m, wrong in zip(n, tests, false, strict=True):
            best = None
            for cutoff, k in zip(CUTOFFS, wrong, strict=True):
                if at_most(int(k), int(size), share) > error / m:
                    break
                best = cutoff
            found.append(best)
        return pd.Series(found, dtype="float64")

    tried = counted.select(stratum, "rule", "n", pairs.alias("tests"), F.array(*(F.col(str(k)) for k in range(len(CUTOFFS)))).alias("false"))
    return tried.select(stratum, "rule", strictest("n", "tests", "false").alias("cutoff")).where("cutoff is not null")


def judge_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang", quality: str = "quality", max_false: float = 0.05, error: float = 0.05) -> DataFrame:
    """Each document's counts, `base_failed` and `kept`.

    Texts under 20 words, or with over 30% of their words in repeated windows,
    fail outright. The others are rejected where a signal is above the cutoff
    certified for the document's stratum (`certified_cutoffs`, from the rows of
    `labels`, whose `quality` is 1 for good documents). Without labels nothing
    more is rejected. Null and empty texts fail; a null stratum is a stratum.
    """
    rows = documents.select(F.col(key).alias("_key"), filled_key(stratum).alias("_stratum"), F.col(text).alias("_text"))
    counts = text_counts(rows, "_text").withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    counts = saved(counts.withColumns({s: F.when(F.col("n_words") > 0, F.expr(e)) for s, e in SIGNALS.items()}), "quality-signals")
    good = labels.select(F.col(key).alias("_key"), (F.col(quality) == 1).alias("_good")).dropna().dropDuplicates(["_key"])
    cutoffs = certified_cutoffs(counts.where("not base_failed").join(good, "_key"), "_stratum", "_good", max_false, error)
    cutoffs = saved(cutoffs.groupBy("_stratum").pivot("rule", list(SIGNALS)).agg(F.min("cutoff")), "quality-cutoffs")
    cutoffs = cutoffs.withColumnsRenamed({s: f"_{s}" for s in SIGNALS})
    rejected = F.greatest(*(F.coalesce(F.col(s) > F.col(f"_{s}"), F.lit(False)) for s in SIGNALS))
    judged = counts.join(cutoffs, "_stratum", "left").withColumn("kept", ~F.col("base_failed") & ~rejected)
    return judged.select(F.col("_key").alias(key), *COUNTS, *SIGNALS, "base_failed", "kept")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *SIGNALS)
