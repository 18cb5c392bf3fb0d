"""Near copies among embeddings, found with an inverted multi-index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.tables import read_table, saved

TRAINING_VECTORS = 20_000  # about so many train the codebooks, whatever the number of vectors
MOST_CENTRES = 1024  # for each half; so the grid has at most a million cells
CELL_VECTORS = 16  # wanted on average
TARGET_RECALL = 0.98
PART = 2_000  # vectors compared at once


class MultiIndex(NamedTuple):
    """Codebooks for the two halves of a vector; a pair of centres is a cell of the grid."""

    left: np.ndarray
    right: np.ndarray
    depth: int  # cells that a search visits

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of both halves to their centres, but for a constant of each vector."""
        half = self.left.shape[1]
        return [(centres**2).sum(1) - 2 * part @ centres.T for part, centres in ((vectors[:, :half], self.left), (vectors[:, half:], self.right))]

    def ranks(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells are nearer to each vector than the one given for it."""
        left, right = self._distances(vectors)
        row, (i, j) = np.arange(len(vectors)), np.divmod(cells, len(self.right))
        reach = left[row, i] + right[row, j]
        right.sort(axis=1)
        return np.array([np.searchsorted(r, d - x).sum() for x, r, d in zip(left, right, reach, strict=True)])

    def nearest_cells(self, vectors: np.ndarray, depth: int | None = None) -> np.ndarray:
        """The cells of each vector, nearest first.

        The cells in the order of their distance combine the nearest centres of both
        halves: the r-th nearest cell has ranks i and j with (i + 1)(j + 1) <= r, so
        only those pairs are compared.
        """
        depth = depth or self.depth
        near, order = [], []
        for distance in self._distances(vectors):
            ranked = np.argsort(distance, axis=1, kind="stable")
            order.append(ranked)
            near.append(np.take_along_axis(distance, ranked, axis=1))
        i, j = (x.ravel() for x in np.indices((len(self.left), len(self.right))))
        i, j = i[keep := (i + 1) * (j + 1) <= depth], j[keep]
        first = np.argsort(near[0][:, i] + near[1][:, j], axis=1, kind="stable")[:, :depth]
        return np.take_along_axis(order[0], i[first], axis=1) * len(self.right) + np.take_along_axis(order[1], j[first], axis=1)


def _centres(points: np.ndarray, count: int, draws: np.random.Generator) -> np.ndarray:
    """Plain k-means."""
    centres = points[draws.choice(len(points), count, replace=False)]
    for _ in range(10):
        nearest = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def train_index(sample: np.ndarray, centres: int, cosine: float, recall: float = TARGET_RECALL) -> MultiIndex:
    """Codebooks from unit vectors, and how many cells to visit.

    The sample's vectors get made-up neighbours in random directions, with cosines
    spread evenly from `cosine` to 1; a search must reach the cells of the share
    `recall` of them.
    """
    draws = np.random.default_rng(11)
    centres = max(1, min(centres, len(sample)))
    half = max(1, sample.shape[1] // 2)
    index = MultiIndex(_centres(sample[:, :half], centres, draws), _centres(sample[:, half:], centres, draws), 1)
    some = sample[draws.choice(len(sample), min(len(sample), 500), replace=False)]
    aside = draws.standard_normal(some.shape)
    aside -= (aside * some).sum(1, keepdims=True) * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    close = draws.uniform(cosine, 1, (len(some), 1))
    cells = index.nearest_cells(close * some + np.sqrt(1 - close**2) * aside)[:, 0]
    ranks = index.ranks(some, cells)
    return index._replace(depth=min(int(np.quantile(ranks, recall, method="higher")) + 1, centres * centres))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _compare(group: pa.Table, cosine: float) -> pa.Table:
    """Links between the vectors stored in a cell and those that visit it.

    For each vector the number of its links (copies counted), and enough links to
    connect what is connected. A link is counted for both ends by the visitor's
    group, unless the other end finds it too.
    """
    visits = group["visits"].to_numpy(zero_copy_only=False).astype(bool)
    stored, coming = group.filter(pa.array(~visits)), group.filter(pa.array(visits))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(stored) and len(coming):
        ids, others = coming["id"].to_numpy(), stored["id"].to_numpy()
        linked = _matrix(coming["vector"]) @ _matrix(stored["vector"]).T >= cosine
        linked &= ids[:, None] != others
        row, column = np.nonzero(linked)
        if len(row):
            out.append((ids, linked @ stored["copies"].to_numpy(), ids))
            reach = np.stack(stored["cells"].to_numpy(zero_copy_only=False))
            home = coming["home"].to_numpy()
            back = np.zeros(len(row), bool)
            for k in range(reach.shape[1]):
                back |= reach[column, k] == home[row]
            missed = np.bincount(column[~back], coming["copies"].to_numpy()[row[~back]], minlength=len(others))
            out.append((others, missed.astype(np.int64), others))
            # The smallest reachable column number, passed to and fro until nothing changes.
            label = np.arange(len(others))
            while True:
                mine = np.full(len(ids), len(others))
                np.minimum.at(mine, row, label[column])
                new = label.copy()
                np.minimum.at(new, column, mine[row])
                if (new == label).all():
                    break
                label = new
            seen = mine < len(others)
            nothing = np.zeros(len(ids) + len(others), np.int64)
            out += [(ids[seen], nothing[: seen.sum()], others[mine[seen]]), (others, nothing[: len(others)], others[label])]
    id_, links, other = (np.concatenate(x) if out else np.empty(0, np.int64) for x in (zip(*out, strict=True) if out else ((),) * 3))
    keep = (links > 0) | (id_ != other)
    return pa.table({"id": id_[keep], "links": links[keep].astype(np.int64), "other": other[keep]})


def group_near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of `cosine` or more, and group what is linked.

    Returns, for each row, `key` (long), n_links (other rows linked directly),
    component_id (the smallest key that links lead to) and kept (whether that is its
    own). Vectors that are null or zero, and those with null or non-finite components,
    link with nothing; others link with vectors of their length.

    Equal vectors are compared once. Codebooks for the two halves, trained on about
    TRAINING_VECTORS vectors, cut the space into a grid of cells; every vector is
    stored in its nearest cell and compared, in double precision, with all vectors
    of the nearest cells up to a depth that meets TARGET_RECALL. Vectors of a length
    that is not the most frequent one share one cell for each length. Cells are compared
    in parts of up to PART vectors, and no pairs are written out. Keys must differ.
    """
    spark = rows.sparkSession
    values = F.col(vector).cast("array<double>")
    vectors = rows.select(F.col(key).cast("long").alias("id"), values.alias("values"))
    sound = "id is not null and exists(values, x -> x <> 0) and forall(values, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    classes = vectors.where(sound).groupBy("values").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = saved(classes, "vectors")
    alone = vectors.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    usual = classes.groupBy(F.size("values").alias("size")).agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("different")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return alone

    length = usual["size"]
    indexed = classes.where(F.size("values") == length).select("values")
    sample = indexed.sample(min(1.0, TRAINING_VECTORS / usual.different), seed=3).collect() or indexed.take(1)
    units = np.array([row[0] for row in sample])
    units /= np.abs(units).max(1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    index = train_index(units, min(MOST_CENTRES, math.isqrt(usual.different // CELL_VECTORS) + 1), cosine)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(lo, PART) for batch in batches for lo in range(0, len(batch), PART)):
            lengths = pc.list_value_length(part.column(2))
            for size in pc.unique(lengths).to_pylist():
                rows = part.filter(pc.equal(lengths, size))
                units = rows.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
                units = units / np.abs(units).max(1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                cells = (index.nearest_cells(units) if size == length else np.full((len(rows), 1), -size)).astype(np.int32)
                packed = pa.array([u.tobytes() for u in units], pa.binary())
                columns = [*rows.columns[:2], packed, pa.array(cells[:, 0]), pa.array(list(cells), pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copies", "vector", "home", "cells"])

    placed = classes.select("id", "copies", "values").mapInArrow(locate, "id long, copies long, vector binary, home int, cells array<int>")
    placed = saved(placed, "vector-cells")
    # At most one row for each cell of the grid.
    stored = placed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / PART).alias("stored_parts"))
    coming = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART).alias("coming_parts"))
    parts = F.broadcast(saved(stored.join(coming, "cell"), "cell-parts"))
    draw = F.xxhash64("id")
    visitors = placed.withColumn("cell", F.explode("cells")).join(parts, "cell").withColumns(
        {"visits": F.lit(True), "x": F.explode(F.sequence(F.lit(0).cast("long"), F.col("stored_parts") - 1)), "y": F.pmod(draw, "coming_parts")}
    )
    members = placed.withColumn("cell", F.col("home")).join(parts, "cell").withColumns(
        {"visits": F.lit(False), "x": F.pmod(draw, "stored_parts"), "y": F.explode(F.sequence(F.lit(0).cast("long"), F.col("coming_parts") - 1))}
    )
    columns = ["cell", "x", "y", "visits", "id", "copies", "vector", "home"]
    both = visitors.select(*columns, F.lit(None).cast("array<int>").alias("cells")).union(members.select(*columns, "cells"))
    found = both.groupBy("cell", "x", "y").applyInArrow(lambda group: _compare(group, cosine), "id long, links long, other long")
    found = saved(found, "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id <> other").select("id", "other"))
    classes = classes.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    component = F.coalesce("component", "id").alias("component")
    known = saved(classes.select("values", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), component), "vector-groups")
    out = vectors.join(known, "values", "left").withColumn("component", F.coalesce("component", "id"))
    kept = F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")
    return out.select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), F.col("component").alias("component_id"), kept)


def grouped_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their links and groups at a cosine of 0.9."""
    return group_near_vectors(read_table(spark, tables_dir, "embeddings"))
