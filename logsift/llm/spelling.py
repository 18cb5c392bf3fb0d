"""Spelling variants: words one edit apart, each led to its most frequent form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.byte_hashes import blocks, joined, span_hashes
from logsift.llm.tables import read_table, saved

SHORTEST = 5  # code points
LEAST = 3  # occurrences
TIMES_MORE = 2  # a word's form is at least so many times as frequent
LIST_ROWS = 30_000  # words that are compared in one task, about
ASKED_AT_ONCE = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), 0xC3])


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every run of letters (A-Z, a-z, À-ÿ) in rows of UTF-8 text; 0xC3 begins the letters À-ÿ."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    solid = _LETTER[data]
    solid[1:] |= data[:-1] == 0xC3
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = solid & (np.append(True, ~solid[:-1]) | edge[:-1])
    ends = solid & (np.append(~solid[1:], True) | edge[1:])
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def count_words(texts: DataFrame, text: str = "text", shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Each run of letters in lower case (A-Z only), as `word`, with its number of occurrences `n`.

    Words of fewer than `shortest` code points or `least` occurrences are left out.
    Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), 4 << 20):
                starts, ends = letter_runs(block.data, block.offsets)
                data = _LOWER[block.data]
                wide = np.concatenate([[0], np.cumsum(data == 0xC3)])
                long = ends - starts - wide[ends] + wide[starts] >= shortest
                starts, ends = starts[long], ends[long]
                _, at, times = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([joined(data, starts[at], ends[at]), pa.array(times.astype(np.int64))], ["word", "n"])

    found = texts.select(text).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class SortedList:
    """Strings in order within groups, as the levels of the tree that their shared beginnings make."""

    def __init__(self, groups: np.ndarray, strings: pa.Array):
        self.groups, self.sizes = groups, pc.utf8_length(strings).to_numpy(zero_copy_only=False).astype(np.int64)
        self.letters = np.frombuffer("".join(strings.to_pylist()).encode("utf-32-le") + bytes(4), np.uint32)
        self.begins = np.cumsum(self.sizes) - self.sizes
        shared = np.full(len(groups), -1)
        same = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        depth = 0
        while len(same):
            shared[same] = depth
            both = (self.sizes[same] > depth) & (self.sizes[same - 1] > depth)
            same = same[both]
            same = same[self.letter(same, depth) == self.letter(same - 1, depth)]
            depth += 1
        self.shared = shared  # letters in common with the string before; -1 at the first of a group

    def letter(self, rows: np.ndarray, place: int) -> np.ndarray:
        """The letter at a place, 0 outside the string."""
        inside = (place >= 0) & (place < self.sizes[rows])
        return np.where(inside, self.letters[np.where(inside, self.begins[rows] + place, 0)], 0)

    def one_edit_apart(self, rows: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, other) of the same group that one inserted, deleted or replaced letter turns into each other.

        The rows go through the list together, one letter of the listed strings at a
        time. Of the matrix of edit distances only the row of that letter is held, and
        there only the three cells next to the diagonal. A beginning that many strings
        share has one such row for them all, and once all three cells exceed one edit,
        all strings with that beginning are skipped.
        """
        nodes = np.flatnonzero(self.shared < 0)
        at = np.searchsorted(self.groups[nodes], self.groups[rows])
        left, middle, right = np.full(len(rows), 2, np.int8), np.zeros(len(rows), np.int8), np.ones(len(rows), np.int8)
        found, depth = [], 0
        while len(rows):
            first = nodes[at]  # only the first string with this beginning can end here
            beyond = self.sizes[rows] - depth
            distance = np.select([beyond == -1, beyond == 0, beyond == 1], [left, middle, right], 2)
            hit = (self.sizes[first] == depth) & (distance == 1) & listed[first]
            found.append((rows[hit], first[hit]))

            below = np.flatnonzero((self.shared <= depth) & (self.sizes > depth))
            parents = np.searchsorted(nodes, below, "right") - 1
            lowest = np.searchsorted(parents, np.arange(len(nodes) + 1))
            count = np.diff(lowest)[at]
            pick = np.repeat(np.arange(len(rows)), count)
            child = np.arange(len(pick)) - np.repeat(np.cumsum(count) - count, count) + lowest[at][pick]
            rows, left, middle, right = rows[pick], left[pick], middle[pick], right[pick]
            letter = self.letter(below, depth)[child]
            new_left = np.minimum(left + (letter != self.letter(rows, depth - 1)), middle + 1)
            new_middle = np.minimum(np.minimum(middle + (letter != self.letter(rows, depth)), right + 1), new_left + 1)
            new_right = np.minimum(right + (letter != self.letter(rows, depth + 1)), new_middle + 1)
            near = np.flatnonzero(np.minimum(np.minimum(new_left, new_middle), new_right) <= 1)
            rows, at, nodes, depth = rows[near], child[near], below, depth + 1
            left, middle, right = (np.minimum(c[near], 2).astype(np.int8) for c in (new_left, new_middle, new_right))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (rows, rows)


def _near_in_lists(table: pa.Table) -> pa.Table:
    """For each word asked about: how many words of its lists are near, and the most frequent of them."""
    table = table.append_column("group", table["stem"].combine_chunks().dictionary_encode().indices)
    table = table.sort_by([("group", "ascending"), ("rest", "ascending"), ("listed", "descending")]).combine_chunks()
    groups, heads, times = (table[c].to_numpy() for c in ("group", "head", "n"))
    asked, listed, short = (table[c].to_numpy() for c in ("asked", "listed", "short"))
    strings = SortedList(groups, table["rest"].chunk(0))
    order = pc.sort_indices(table.select(["n", "word"]), [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    near, best = np.zeros(len(order), np.int64), np.full(len(order), len(order))
    rows = np.flatnonzero(asked)
    for lo in range(0, len(rows), ASKED_AT_ONCE):
        one, other = strings.one_edit_apart(rows[lo : lo + ASKED_AT_ONCE], listed)
        new = (heads[one] != heads[other]) & ~(short[one] & short[other])
        one, other = one[new], other[new]
        near += np.bincount(one, minlength=len(near))
        np.minimum.at(best, one, rank[other])
    with_near = np.flatnonzero(near)
    form = order[best[with_near]]
    words = table["word"]
    return pa.table({"word": words.take(with_near), "n_near": near[with_near], "form": words.take(form), "form_n": times[form]})


def near_words(words: DataFrame, list_rows: int = LIST_ROWS) -> DataFrame:
    """For each of the distinct words (word, n) that has any: n_near, the number of words one edit apart, and the most frequent one, form, with form_n.

    Two such words, the longer of `b` letters, share their first b / 2 letters or
    all after them, so they meet in the list of words with that beginning or end.
    What is left of the words is compared there (`SortedList`); two words shorter than
    `b` are left to their own lists. Lists are put
    together for tasks of about `list_rows`; longer ones are cut into blocks, and
    each block is compared with every other.
    """
    longest = words.withColumn("b", F.explode(F.expr("array(length(word), length(word) + 1)"))).withColumn("k", F.expr("b div 2"))
    start, end = F.expr("substring(word, 1, k)"), F.expr("right(word, b - k)")
    sides = F.array(
        F.struct(F.concat_ws(" ", F.lit("<"), "b", start).alias("stem"), F.expr("substring(word, k + 1)").alias("rest"), F.xxhash64("word").alias("head")),
        # Pairs that share the beginning too are found there.
        F.struct(F.concat_ws(" ", F.lit(">"), "b", end).alias("stem"), F.expr("reverse(left(word, length(word) - b + k))").alias("rest"), F.xxhash64(start).alias("head")),
    )
    entries = saved(longest.select("word", "n", F.expr("length(word) < b").alias("short"), F.explode(sides).alias("side")).select("word", "n", "short", "side.*"), "word-lists")
    lists = entries.groupBy("stem").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > list_rows)
    long_lists = lists.select("stem", F.ceil(F.col("members") / list_rows).alias("blocks"))
    entries = entries.join(long_lists, "stem", "left").withColumn("block", F.expr("pmod(xxhash64(word), coalesce(blocks, 1))"))
    roles = F.expr("""if(blocks is null, array(struct(stem, true as asked, true as listed)), flatten(transform(sequence(0L, blocks - 1), other -> array(
        struct(concat_ws(' ', stem, block, other) as stem, true as asked, false as listed),
        struct(concat_ws(' ', stem, other, block) as stem, false as asked, true as listed)))))""")
    entries = entries.select("word", "n", "short", "rest", "head", F.explode(roles).alias("role"))
    entries = entries.select("word", "n", "short", "rest", "head", "role.*")
    tasks = max(1, -(-words.count() * 4 // list_rows))
    found = entries.groupBy(F.expr(f"pmod(xxhash64(stem), {tasks})").alias("task")).applyInArrow(_near_in_lists, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def group_spelling_variants(words: DataFrame, times_more: int = TIMES_MORE) -> DataFrame:
    """The words with their form and root: word, form, root, n, n_near, form_n.

    `words` has the distinct words `word` and their occurrences `n`. Words are near
    if they differ by one inserted, deleted or replaced code point. A word's form is
    its most frequent near word (of equal ones the first in code-point order), if it
    is at least `times_more` times as frequent as the word itself, else null. The
    root is where forms lead in the end: the word itself if it has none.
    """
    words = saved(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    led = F.col("form_n") >= times_more * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("form")).alias("form"), F.when(led, F.col("form_n")).alias("form_n"))
    near = saved(near, "near-words")
    roots, moved = saved(near.where("form is not null").select("word", F.col("form").alias("root")), "word-roots"), True
    while moved:  # each pass doubles the steps taken; counts double with each step
        further = roots.toDF("root", "next")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = saved(roots, "word-roots")
        moved = bool(roots.where("moved").head(1))
        roots = roots.drop("moved")
    out = near.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
