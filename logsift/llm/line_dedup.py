"""Remove lines that repeat, exactly or nearly, anywhere in the corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.byte_hashes import LOWER, blocks, joined, mix, span_hashes, word_spans
from logsift.llm.components import connected_components
from logsift.llm.near_copies import link_within_buckets, parity_marks
from logsift.llm.tables import read_table, saved

PERCENT = 85
MARKS = 2  # longs in the marks of a line
FINE_MARKS = 16  # longs in the marks that are compared before the words are
CELLS = 1 << 20
COUNT_PARTS = 64  # in which counts are added up
PART_ENTRIES = 1_000_000  # word pairs that are sorted together, about
FILTER_BITS = 1 << 25
DEALT_PAIRS = 1_000_000  # that a task holds before it deals them out


def _most_edits(size: np.ndarray) -> np.ndarray:
    """Words that may change between two lines, of which the longer has `size` words."""
    return (100 - PERCENT) * size // 100


def _cells(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(CELLS)).astype(np.int64)


def _following(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each pair of neighbours: the words at the places `first`, and those after them."""
    return mix(words[first] + mix(words[first + 1]))


def commonness(texts: DataFrame) -> np.ndarray:
    """How common the words (row 0) and pairs of neighbouring words (row 1) of each of CELLS cells are in the column `text`, from 0 to 255.

    Every text is counted. Tasks add up their counts first, so what they send does not
    grow with their texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros((2, CELLS), np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                starts, ends, _ = word_spans(block)
                words = span_hashes(block.data, starts, ends, LOWER)
                np.add.at(times[0], _cells(words), 1)
                np.add.at(times[1], _cells(_following(words, np.arange(len(words) - 1))), 1)
        parts = [part.tobytes() for part in times.reshape(COUNT_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "times"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, times in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(times.as_buffer(), np.int64)
        levels = [np.minimum(8 * np.log2(1 + times), 255).astype(np.uint8).tobytes() for times in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    counted = texts.select("text").mapInArrow(count, "part int, times binary").repartition("part")
    found = {row.part: row.levels for row in counted.mapInArrow(add, "part int, levels binary").collect()}
    return np.frombuffer(b"".join(found[k] for k in sorted(found)), np.uint8).reshape(2, -1) if found else np.zeros((2, CELLS), np.uint8)


def rare_pairs(words: np.ndarray, first: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line, a run of word hashes that begins at `first`: its rarest pairs of neighbouring words, and how many they are.

    An edit breaks two pairs at most, or one if it inserts a word. So of one pair
    more than the allowed edits can break, one is left; and the rarest pair that two
    similar lines have in common is among those of both, whatever counts as rare.
    Pairs that are common themselves come last (`commonness`): so a passage that many
    different lines quote does not bring them together.
    """
    sizes = np.diff(np.append(first, len(words)))
    row = np.repeat(np.arange(len(first)), sizes)
    inner = np.flatnonzero(row[1:] == row[:-1])
    of_words, hashes = common[0][_cells(words)].astype(np.uint64), _following(words, inner)
    order = of_words[inner] + of_words[inner + 1] + np.uint64(2) * common[1][_cells(hashes)]
    pairs = order << np.uint64(54) | hashes >> np.uint64(10)
    row = row[inner]
    order = np.lexsort((pairs, row))
    pairs = pairs[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    chosen = place < np.maximum(2 * _most_edits(sizes) + 1, 2 * _most_edits(sizes + 1))[row]
    chosen[1:] &= (pairs[1:] != pairs[:-1]) | (row[1:] != row[:-1])
    return mix(pairs[chosen]).view(np.int64), np.bincount(row[chosen], minlength=len(first))


class Lines(NamedTuple):
    """The lines of a block of texts that have a word."""

    row: np.ndarray  # of the column
    number: np.ndarray  # within the text, from 0
    hash: np.ndarray  # of the words and their order
    size: np.ndarray  # in words
    words: np.ndarray  # hashes of all words, one line after the other
    data: np.ndarray  # bytes of the block
    begin: np.ndarray  # of each line in `data`
    end: np.ndarray


def _lines(column: pa.Array) -> Iterator[Lines]:
    for block in blocks(column):
        starts, ends, _ = word_spans(block)
        bounds = np.union1d(np.flatnonzero(block.data == 10) + 1, block.offsets[:-1])
        sizes = np.diff(np.append(np.searchsorted(starts, bounds), len(starts)))
        stops = np.append(bounds[1:], len(block.data))[sizes > 0]
        bounds, sizes = bounds[sizes > 0], sizes[sizes > 0]
        if not len(sizes):
            continue
        words = span_hashes(block.data, starts, ends, LOWER)
        row = np.searchsorted(block.offsets, bounds, "right") - 1
        breaks = np.concatenate([[0], np.cumsum(block.data == 10)])
        begin = np.cumsum(sizes) - sizes
        place = (np.arange(len(words)) - np.repeat(begin, sizes)).astype(np.uint64)
        line = mix(np.add.reduceat(mix(words + mix(place)), begin)).view(np.int64)
        yield Lines(row + block.row, breaks[bounds] - breaks[block.offsets[row]], line, sizes, words, block.data, bounds, stops - (block.data[stops - 1] == 10))


def number_lines(rows: DataFrame) -> DataFrame:
    """Of (key, text): key, number, hash, size and marks of each line that has a word."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in _lines(batch.column(1)):
                marks = parity_marks(lines.words, np.cumsum(lines.size) - lines.size, MARKS).T
                columns = map(pa.array, (lines.number, lines.hash, lines.size, *marks))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(lines.row)), *columns], names)

    names = ["key", "number", "line", "size", *(f"mark{k}" for k in range(MARKS))]
    return rows.mapInArrow(scan, f"key {rows.schema['key'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names[1:]))


def pair_lines(texts: DataFrame) -> DataFrame:
    """Hash and rare word pairs of each line of the column `text` in which a word may change."""
    common = commonness(texts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in _lines(batch.column(0)):
                editable = _most_edits(lines.size + 1) > 0
                sizes, words = lines.size[editable], lines.words[np.repeat(editable, lines.size)]
                if len(sizes):
                    pairs, counts = rare_pairs(words, np.cumsum(sizes) - sizes, common)
                    pairs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(pairs))
                    yield pa.RecordBatch.from_arrays([pa.array(lines.hash[editable]), pairs], ["line", "pairs"])

    return texts.select("text").mapInArrow(scan, "line long, pairs array<long>")


def shared_pairs(pairs: DataFrame, parts: int) -> DataFrame:
    """Of the rows of `pair_lines`: each word pair (bucket) that different lines share, with each of those lines (key).

    Most pairs are in one line only. So they travel as packed numbers, dealt by their
    hash into `parts`, and only shared ones become rows.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def dealt() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            _, first = np.unique(table["line"].to_numpy(), return_index=True)  # copies of a line count once
            table = table.take(pa.array(first))
            column = table["pairs"].combine_chunks()
            lines = np.repeat(table["line"].to_numpy(), column.value_lengths().to_numpy())
            buckets = column.flatten().to_numpy()
            part = (buckets.view(np.uint64) % np.uint64(parts)).astype(np.int32)
            buckets = (buckets >> 32).astype(np.int32)  # enough within a part
            order = np.argsort(part, kind="stable")
            found, begin = np.unique(part[order], return_index=True)
            packed = [pa.array([x.tobytes() for x in np.split(column[order], begin[1:])], pa.binary()) for column in (buckets, lines)]
            return pa.RecordBatch.from_arrays([pa.array(found), *packed], ["part", "buckets", "lines"])

        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(1).flatten())
            if size >= DEALT_PAIRS:
                yield dealt()
                held, size = [], 0
        if size:
            yield dealt()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for part, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(part, []).append(packed)
        while held:
            part, packed = held.popitem()
            buckets, lines = (np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*packed, strict=True), (np.int32, np.int64), strict=True))
            for distinct in (False, True):  # most go before copies of a line are looked for
                order = np.lexsort((lines, buckets)) if distinct else np.argsort(buckets)
                buckets, lines = buckets[order], lines[order]
                if distinct:
                    new = np.append(True, (buckets[1:] != buckets[:-1]) | (lines[1:] != lines[:-1]))[: len(lines)]
                    buckets, lines = buckets[new], lines[new]
                same = buckets[1:] == buckets[:-1]
                shared = (np.append(same, False) | np.append(False, same))[: len(lines)]
                buckets, lines = buckets[shared], lines[shared]
            buckets = buckets + (np.int64(part) << 32)
            for lo in range(0, len(lines), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[lo : lo + 100_000]) for x in (buckets, lines)], ["bucket", "key"])

    return pairs.mapInArrow(deal, "part int, buckets binary, lines binary").repartition(parts, "part").mapInArrow(meet, "bucket long, key long")


def edit_distance(a: Sequence[int], b: Sequence[int]) -> int:
    """Words to insert, delete or replace.

    One column of the distance table at a time, held as the bits of two numbers:
    where the distance grows and where it falls from one word of `a` to the next.
    """
    if not len(a):
        return len(b)
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    every, last, distance = (1 << len(a)) - 1, len(a) - 1, len(a)
    grows, falls = every, 0
    for word in b:
        same = places.get(word, 0)
        level = (((same & grows) + grows) ^ grows) | same | falls
        more, less = falls | (every & ~(level | grows)), level & grows
        distance += (more >> last & 1) - (less >> last & 1)
        more, less = more << 1 | 1, less << 1
        grows, falls = every & (less | ~(level | more)), every & more & level
    return distance


def _similar(texts: pa.Array, others: pa.Array) -> list[bool]:
    """Which lines have an edit distance of at most (100 - PERCENT)% of the longer one's words."""

    def words(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        lines, marks = [], []
        for block in blocks(column):
            starts, ends, first = word_spans(block)
            hashes = span_hashes(block.data, starts, ends, LOWER)
            lines += np.split(hashes, first[1:-1])
            marks.append(parity_marks(hashes, first[:-1], FINE_MARKS))
        return lines, np.concatenate(marks) if marks else np.empty((0, FINE_MARKS), np.int64)

    (ones, marks), (twos, marks2) = words(texts), words(others)
    most = _most_edits(np.array([max(len(a), len(b)) for a, b in zip(ones, twos, strict=True)], np.int64))
    # An edit changes two bits at most, so most pairs that differ too much need no closer look.
    close = np.bitwise_count((marks ^ marks2).view(np.uint64)).sum(1) <= 2 * most
    return [bool(c) and edit_distance(a.tolist(), b.tolist()) <= m for c, a, b, m in zip(close, ones, twos, most.tolist(), strict=True)]


def _filter_of(keys: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, of which each value of the column `key` sets one."""
    found = keys.groupBy(F.expr(f"key >> 6 & {FILTER_BITS // 64 - 1}").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def _passes(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which keys have their bit set: all that set one, and some others."""
    return (bits[keys >> 6 & FILTER_BITS // 64 - 1] >> (keys & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def texts_of_lines(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Key (hash) and text of the lines of the column `text` whose hashes are in the column `key` of `wanted`, and of a few others.

    Tasks get a filter of fixed size, so no text travels to meet its hash. Lines of
    equal words may come several times.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_filter_of(wanted))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in _lines(batch.column(0)):
                chosen = np.flatnonzero(_passes(lines.hash, shared.value))
                chosen = chosen[np.unique(lines.hash[chosen], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array(lines.hash[chosen]), joined(lines.data, lines.begin[chosen], lines.end[chosen])], ["key", "text"])

    return texts.select("text").mapInArrow(cut, "key long, text string")


def with_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """One of the rows (key, text) for each of the `keys`; only texts that pass their filter are shuffled."""
    shared = texts.sparkSession.sparkContext.broadcast(_filter_of(keys))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_passes(batch.column(0).to_numpy(), shared.value)))

    return texts.mapInArrow(pick, texts.schema).join(keys, "key", "left_semi").dropDuplicates(["key"])


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` with each repeated line kept once, and the column n_removed_lines.

    Lines are equal if their words are, whatever the case and white space, and
    linked if at most (100 - PERCENT)% of the words must change to turn one into the
    other. All such lines are found: they share one of their rarest pairs of
    neighbouring words (`rare_pairs`). Of each connected group of lines, the
    occurrence in the document with the smallest key stays, there the first one.
    Lines without a word are left alone. The rest of a text is unchanged; null and
    empty texts stay as they are. The keys must differ, and rows without one are
    returned unchanged.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    lines = saved(number_lines(rows), "lines")
    marks = [F.min(f"mark{k}") for k in range(MARKS)]
    different = lines.groupBy("line").agg(F.min(F.struct("key", "number")).alias("place"), F.min("size").alias("size"), F.array(*marks).alias("marks"))
    different = saved(different, "different-lines")
    words = different.agg(F.sum("size")).first()[0] or 0
    shared = shared_pairs(pair_lines(rows), 1 + 2 * (100 - PERCENT) * words // (100 * PART_ENTRIES))
    entries = shared.join(different.select(F.col("line").alias("key"), "size", "marks", F.lit(0).alias("weight")), "key")
    entries = saved(entries, "line-entries")
    texts = saved(texts_of_lines(rows, entries), "line-texts")

    def close(size: Column, other: Column, differing: Column) -> Column:  # an edit changes two bits at most
        return 100 * differing <= 2 * (100 - PERCENT) * F.greatest(size, other)

    links = link_within_buckets(entries, lambda keys: with_keys(texts, keys), _similar, close, PERCENT, MARKS, rounds=2)
    groups = connected_components(links)

    places = different.join(groups, F.col("line") == F.col("node"), "left").select("line", "place", F.coalesce("component", "line").alias("group"))
    kept = places.groupBy("group").agg(F.min("place").alias("kept"))
    kept = saved(places.join(kept, "group").select("line", F.col("kept.key").alias("kept_key"), F.col("kept.number").alias("kept_number")), "kept-lines")
    removed = lines.select("key", "number", "line").join(kept, "line").where("key <> kept_key or number <> kept_number")
    removed = removed.groupBy(F.col("key").alias("_key")).agg(F.collect_list("number").alias("_removed"))

    @F.arrow_udf(T.StringType())
    def without(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for value, numbers in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
            if numbers:
                gone = set(numbers)
                value = "\n".join(line for k, line in enumerate(value.split("\n")) if k not in gone)
            out.append(value)
        return pa.array(out, pa.string())

    rest = documents.join(removed, documents[key] == F.col("_key"), "left")
    return rest.withColumns({text: without(text, "_removed"), "n_removed_lines": F.coalesce(F.array_size("_removed"), F.lit(0))}).drop("_key", "_removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that another document, or an earlier line, has."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))
