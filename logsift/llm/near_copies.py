"""Near copies of documents, found with MinHash tables that are pairs of smaller hash collections."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.byte_hashes import LOWER, blocks, mix, shingle_hashes, span_hashes, word_spans
from logsift.llm.components import connected_components
from logsift.llm.tables import read_table, saved

HALVES = 8  # half keys in each of the two collections; every pair of them is the key of a table
HALF_HASHES = 3  # MinHash values in a half key
ROUNDS = 3
MARKS = 16  # longs in the marks of a shingle set
BLOCK_ROWS = 1000
_FACTORS = mix(np.arange(1, 2 * HALVES * HALF_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct word shingles of each text, as sorted hashes; A-Z count as a-z."""
    for block in blocks(texts):
        starts, ends, first = word_spans(block)
        hashes = span_hashes(block.data, starts, ends, LOWER)
        for lo, hi in zip(first[:-1], first[1:], strict=True):
            yield np.unique(shingle_hashes(hashes[lo:hi], words))


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """Two collections of HALVES keys, each made of the smallest values under HALF_HASHES hash functions."""
    smallest = np.array([(shingles * factor).min() for factor in _FACTORS]).reshape(2 * HALVES, HALF_HASHES)
    keys = np.arange(2 * HALVES, dtype=np.uint64)
    for column in smallest.T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def parity_marks(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """For each run of hashes that begins at `first`, `width` longs in which every hash flips one bit.

    So two runs differ in at least as many hashes as their marks differ in bits.
    """
    column, bit = hashes % np.uint64(width), np.uint64(1) << (hashes >> np.uint64(58))
    return np.stack([np.bitwise_xor.reduceat(np.where(column == k, bit, 0), first) for k in range(width)], axis=1).view(np.int64)


def sketch(rows: DataFrame, words: int) -> DataFrame:
    """For each (key, text): key, n_shingles, a 128-bit digest of the shingle set, its half keys and its marks."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for s in shingle_sets(batch.column(1), words):
                digest = s.sum(dtype=np.uint64), mix(s ^ np.uint64(words)).sum(dtype=np.uint64)
                more = (half_keys(s), parity_marks(s, np.array([0]), MARKS)[0]) if len(s) else ([], [])
                found.append((len(s), *(int(d.view(np.int64)) for d in digest), *more))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            longs = [pa.array(c, pa.int64()) for c in columns[:3]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *longs, *(pa.array(c, pa.list_(pa.int64())) for c in columns[3:])], names)

    names = ["key", "n_shingles", "digest", "digest2", "halves", "marks"]
    return rows.mapInArrow(compute, "key long, n_shingles long, digest long, digest2 long, halves array<long>, marks array<long>")


def _tables(sets: DataFrame) -> DataFrame:
    """Rows (bucket, key, size, weight, marks): the table entries that more than one set may share.

    A half key that no other set has can't lead to a partner, so only the others
    are combined. `weight` says how common a set's half keys are: of a group of
    near copies, the one that most others resemble has the highest.
    """
    half = sets.select("key", "n_shingles", F.posexplode("halves").alias("at", "half"))
    shared = half.groupBy("half").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    own = half.join(shared, "half").groupBy("key", "n_shingles")
    own = own.agg(F.sum(F.log("times")).alias("weight"), F.collect_list(F.struct("at", "half")).alias("own"))
    pairs = f"""flatten(transform(filter(own, x -> x.at < {HALVES}), x ->
        transform(filter(own, y -> y.at >= {HALVES}), y -> xxhash64(x.half, y.half))))"""
    own = own.join(sets.select("key", "marks"), "key")
    return own.select("key", F.col("n_shingles").alias("size"), F.round("weight", 6).alias("weight"), "marks", F.explode(F.expr(pairs)).alias("bucket"))


def similar_shingles(words: int, percent: int) -> Callable[[pa.Array, pa.Array], list[bool]]:
    """Compares texts, pair by pair, on their whole shingle sets."""

    def compare(texts: pa.Array, others: pa.Array) -> list[bool]:
        out = []
        for x, y in zip(shingle_sets(texts, words), shingle_sets(others, words), strict=True):
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return out

    return compare


def close_shingles(percent: int) -> Callable[[Column, Column, Column], Column]:
    """Whether sets of the sizes given can have a Jaccard similarity of `percent` if they differ in so many shingles at least."""
    return lambda size, other, differing: (100 + percent) * differing <= (100 - percent) * (size + other)


def _verified(pairs: DataFrame, texts: Callable[[DataFrame], DataFrame], similar: Callable[[pa.Array, pa.Array], list[bool]]) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(similar(batch.column(2), batch.column(3)), pa.bool_()))

    pairs = saved(pairs.distinct(), "pairs-to-compare")
    found = texts(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    one, other = found.toDF("a", "text_a"), found.toDF("b", "text_b")
    compared = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return saved(compared.mapInArrow(compare, "a long, b long"), "similar-pairs")


def _with_components(entries: DataFrame, found: DataFrame | None) -> DataFrame:
    if found is None:
        return entries.withColumn("component", F.col("key"))
    groups = connected_components(found)
    return entries.join(groups, entries.key == groups.node, "left").withColumn("component", F.coalesce("component", "key")).drop("node")


def link_within_buckets(
    entries: DataFrame,
    texts: Callable[[DataFrame], DataFrame],
    similar: Callable[[pa.Array, pa.Array], list[bool]],
    close: Callable[[Column, Column, Column], Column],
    percent: int,
    width: int,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Links (a, b) that connect all that is similar within the buckets of `entries`.

    `entries` has the columns bucket, key, size, weight and marks (`width` longs of
    `parity_marks`); `texts` gives key and text for a column of keys. Sizes must
    agree to `percent`, and `close` says whether two sizes allow for the number of
    bits in which the marks differ; only pairs that pass both are compared in full.

    In each bucket, all are first compared with one of them: the one of the highest
    weight, then, where a bucket still holds several groups, one drawn at random,
    `rounds` times in all. So a group of near copies costs comparisons in proportion
    to its size. What then is still in different groups is compared pair by pair,
    large buckets in blocks of about BLOCK_ROWS by BLOCK_ROWS.
    """

    def may_be_similar(one: str, other: str) -> Column:
        size, size2 = F.col(f"{one}.size"), F.col(f"{other}.size")
        differing = sum((F.bit_count(F.col(f"{one}.marks")[k].bitwiseXOR(F.col(f"{other}.marks")[k])) for k in range(width)), F.lit(0))
        fits = 100 * F.least(size, size2) >= percent * F.greatest(size, size2)
        return (F.col(f"{one}.component") != F.col(f"{other}.component")) & fits & close(size, size2, differing)

    pair = F.greatest("one.key", "other.key").alias("a"), F.least("one.key", "other.key").alias("b")
    several = F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("members")
    columns, found = entries.columns, None
    for turn in range(rounds):
        rank = F.col("weight") if turn == 0 else F.xxhash64(F.lit(turn), "key", "bucket")
        still = _with_components(entries, found)
        pivots = still.groupBy("bucket").agg(F.max(F.struct(rank.alias("rank"), "key", "size", "component", "marks")).alias("other"), *several)
        met = still.alias("one").join(pivots.where("least < most"), "bucket").where("one.key <> other.key")
        new = _verified(met.where(may_be_similar("one", "other")).select(*pair), texts, similar)
        # The one that all were compared with is done in this bucket.
        entries = saved(met.where("members > 2").select("bucket", *(F.col(f"one.{c}") for c in columns if c != "bucket")), "bucket-rest")
        found = new if found is None else found.union(new)

    still = _with_components(entries, found)
    open_buckets = still.groupBy("bucket").agg(*several).where("least < most").select("bucket", F.ceil(F.col("members") / BLOCK_ROWS).alias("blocks"))
    still = still.join(open_buckets, "bucket").withColumn("block", F.expr("pmod(xxhash64(key), blocks)"))
    still = saved(still.select("bucket", "blocks", "block", "key", "size", "component", "marks"), "open-buckets")
    one = still.withColumn("block2", F.explode(F.expr("sequence(block, blocks - 1)")))
    other = still.withColumnRenamed("block", "block2").withColumn("block", F.explode(F.expr("sequence(0L, block2)")))
    same = (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.block") == F.col("other.block")) & (F.col("one.block2") == F.col("other.block2"))
    once = (F.col("one.block") < F.col("one.block2")) | (F.col("one.key") < F.col("other.key"))
    rest = one.alias("one").join(other.alias("other"), same & once & may_be_similar("one", "other"))
    return found.union(_verified(rest.select(*pair), texts, similar))


def group_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of `percent` or more.

    Returns, for each row, `key` (long), n_shingles, component_id (the smallest key
    that links lead to) and kept (whether that is its own). Texts with fewer words
    than a shingle count as one; null and empty texts link with nothing.

    Equal sets are grouped first and go on as one. The others get HALVES ** 2 table
    keys from 2 * HALVES half keys: two sets meet in some table with a chance of
    99.4% at a similarity of 0.8, and more above. Those that meet are compared on
    their full sets (`link_within_buckets`), first with the one that most resemble.

    Rows that repeat a key count as linked; a row with a null key is kept alone.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketches = saved(sketch(rows, words), "sketches")
    linkable = sketches.where("n_shingles > 0 and key is not null")
    same = ["n_shingles", "digest", "digest2"]
    classes = saved(linkable.groupBy(*same, "halves", "marks").agg(F.min("key").alias("key")), "shingle-sets")
    entries = saved(_tables(classes), "minhash-tables")
    texts = rows.join(entries.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    texts = saved(texts.select("key", "text"), "compared-texts")

    links = linkable.join(classes.select(*same, F.col("key").alias("first")), same).where("key <> first").select("key", "first")
    found = link_within_buckets(
        entries, lambda keys: texts.join(keys, "key", "left_semi"), similar_shingles(words, percent), close_shingles(percent), percent, MARKS
    )
    groups = connected_components(found.union(links.toDF("a", "b")))
    out = sketches.select("key", "n_shingles").join(groups, F.col("key") == F.col("node"), "left")
    out = out.withColumn("component_id", F.coalesce("component", "key"))
    kept = F.coalesce(F.col("component_id") == F.col("key"), F.lit(True)).alias("kept")
    return out.select(F.col("key").alias(key), "n_shingles", "component_id", kept)


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their group of near copies: four-word shingles, similarity 0.8."""
    return group_near_copies(read_table(spark, tables_dir, "documents"), words=4)
