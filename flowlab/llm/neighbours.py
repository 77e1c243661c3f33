"""Nearest neighbours by stable random projections, searched through kd-trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.llm.common import saved


def chi_square_quantile(dims: int, normal: float) -> float:
    """Chi-square value that a share of draws stays below; the share is given as a normal deviate."""
    part = 2 / (9 * dims)
    return dims * (1 - part + normal * part**0.5) ** 3


def projection(length: int, dims: int) -> np.ndarray:
    """Normal directions, the same for all vectors of a length."""
    return np.random.default_rng(3).normal(size=(length, dims))


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    away = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        x = points[:, d, None]
        away += np.maximum(np.maximum(low[:, d] - x, x - high[:, d]), 0) ** 2
    return away


class ProjectedTree:
    """Vectors under a kd-tree of their projections to a few dimensions.

    With normal projections, the squared projected distance of a pair is its
    squared distance times a chi-square value. A search verifies vectors leaf by
    leaf, nearest projections first, and stops at the first leaf so far off that
    a nearer neighbour there would be a chi-square value beyond the quantile.
    """

    def __init__(self, vectors: np.ndarray, dims: int, leaf: int = 256) -> None:
        self.vectors = vectors
        self.axes = projection(vectors.shape[1], dims)
        points = vectors @ self.axes
        self.leaves, todo = [], [np.arange(len(vectors))]
        while todo:
            own = todo.pop()
            if len(own) <= leaf:
                self.leaves.append(own)
                continue
            axis = np.ptp(points[own], axis=0).argmax()
            order = own[np.argpartition(points[own, axis], len(own) // 2)]
            todo += [order[:len(own) // 2], order[len(own) // 2:]]
        self.low = np.array([points[x].min(axis=0) for x in self.leaves])
        self.high = np.array([points[x].max(axis=0) for x in self.leaves])

    def search(self, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int,
               quantile: float, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, squared distances) of the ``k`` nearest to each query, ties to the smaller id; -1 where there are fewer.

        ``own`` has the id of each query, which never counts as its neighbour.
        What is further off than the squared distance ``bound`` may be left out.
        """
        away = box_distances(queries @ self.axes, self.low, self.high)
        order = np.argsort(away, axis=1, kind="stable")
        best = np.full((len(queries), k), np.inf)
        names = np.full((len(queries), k), np.iinfo(np.int64).max)
        active = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            near = order[active, turn]
            going = away[active, near] <= quantile * np.minimum(best[active, -1], bound[active])
            active, near = active[going], near[going]
            if not len(active):
                break
            for leaf in np.unique(near):
                members = self.leaves[leaf]
                rows = active[near == leaf]
                for part in range(0, len(rows), 64):
                    at = rows[part:part + 64]
                    gap = ((queries[at, None] - self.vectors[members]) ** 2).sum(axis=2)
                    gap[own[at, None] == ids[members]] = np.inf
                    gap = np.concatenate([best[at], gap], axis=1)
                    name = np.concatenate([names[at], np.broadcast_to(ids[members], (len(at), len(members)))], axis=1)
                    first = np.lexsort((name, gap), axis=1)[:, :k]
                    best[at], names[at] = np.take_along_axis(gap, first, 1), np.take_along_axis(name, first, 1)
        return np.where(np.isinf(best), -1, names), best


class Cells:
    """Cuts the projected space into 2**depth cells of about as many vectors each, by the medians of a sample."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.axis, self.value = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
        members = {0: points}
        for node in range(len(self.axis)):
            own = members.pop(node)
            if len(own):
                self.axis[node] = axis = np.ptp(own, axis=0).argmax()
                self.value[node] = np.median(own[:, axis])
            above = own[:, self.axis[node]] > self.value[node]
            members |= {2 * node + 1: own[~above], 2 * node + 2: own[above]}

    def of(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.value[node])
        return node - len(self.axis)


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def search_cells(data: DataFrame, asking: DataFrame, dims: int, k: int, quantile: float) -> DataFrame:
    """(query_id, vec_id, gap): up to ``k`` nearest of ``data`` (cell, part, id, v) to each row of ``asking`` in the same part.

    ``asking`` also has ``bound``, the squared distance beyond which nothing
    counts. A task holds the vectors of one part at a time, while the queries
    stream past them.
    """
    columns = ["cell", "part", "id", "v", "bound"]
    rows = data.withColumn("bound", F.lit(None).cast("double")).select(columns).unionByName(asking.select(columns))
    dealt = rows.repartition("cell", "part").sortWithinPartitions("cell", "part", F.col("bound").asc_nulls_first())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, tree, ids = None, [], None, None
        for batch in batches:
            cell, part, name = (batch[c].to_numpy() for c in ("cell", "part", "id"))
            asks = batch["bound"].is_valid().to_numpy(zero_copy_only=False)
            new = (np.diff(cell) != 0) | (np.diff(part) != 0) | (asks[1:] != asks[:-1])
            cuts = [0, *np.flatnonzero(new) + 1, len(cell)]
            for at, to in zip(cuts, cuts[1:]):
                if at == to:
                    continue
                if place != (cell[at], part[at]):
                    place, held, tree = (cell[at], part[at]), [], None
                vectors = _matrix(batch["v"].slice(at, to - at))
                if not asks[at]:
                    held.append((name[at:to], vectors))
                    continue
                if tree is None and held:
                    ids, tree = np.concatenate([x for x, _ in held]), ProjectedTree(np.concatenate([x for _, x in held]), dims)
                    held = []
                if tree is None:
                    continue
                own, bound = name[at:to], batch["bound"].slice(at, to - at).to_numpy()
                found, gaps = tree.search(ids, vectors, own, k, quantile, bound)
                fits = np.isfinite(gaps) & (gaps <= bound[:, None] * (1 + 1e-9))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, k)[fits.ravel()]), pa.array(found[fits]), pa.array(gaps[fits])],
                    ["query_id", "vec_id", "gap"])

    return dealt.mapInArrow(search, "query_id long, vec_id long, gap double")


def nearest(vectors: DataFrame, queries: Column, id_column: str = "vec_id", vector_column: str = "embedding",
            k: int = 10, dims: int = 8, normal: float = 2.33, rows_per_tree: int = 16_384,
            most_sampled: int = 65_536) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors of each row that ``queries`` marks.

    The score is the Euclidean distance in double precision. The projected space
    is cut into cells, fitted on at most ``most_sampled`` vectors; every usable
    vector is in the tree of its cell, or one of several if the cell is large. A
    query first searches one tree of its own cell. The distances found there
    decide, by the same stopping test as within a tree, which other cells it
    has to visit. ``normal`` sets that test: 2.33 misses about one neighbour in
    a hundred.

    Rows with a null id, and vectors that are null, empty, zero or not finite,
    take no part, nor do those whose length isn't the usual one. No vector is a
    neighbour of its own id. Copies under other ids are neighbours like any
    others. Rows that repeat both id and vector count once; an id with several
    vectors asks for the smallest of them, in order of components.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v"))).groupBy("id", "v").agg(F.max("asks").alias("asks"))
    rows = saved(rows)
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score"))
    rows = rows.where(F.size("v") == usual["n"])
    axes, quantile = projection(usual["n"], dims), chi_square_quantile(dims, normal)

    @F.arrow_udf("array<double>")
    def projected(v: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1) * dims, pa.int32()), pa.array((_matrix(v) @ axes).ravel()))

    @F.arrow_udf("long")
    def cell_of(place: pa.Array) -> pa.Array:
        return pa.array(cells.of(_matrix(place)))

    # Of equal vectors, no query can need more than the k + 1 with the smallest ids.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    data = saved(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "v", projected("v").alias("place")))
    sample = data.orderBy(F.xxhash64("id"), "id").limit(most_sampled).select("place").collect()
    depth = min(usual["count"] // rows_per_tree, len(sample) // 16).bit_length()
    cells = Cells(np.array([x["place"] for x in sample]), depth)
    data = data.withColumn("cell", cell_of("place"))
    ends = [f(F.get("place", F.lit(d))) for f in (F.min, F.max) for d in range(dims)]
    # One row for each cell, so fewer than the sample has vectors.
    boxes = data.groupBy("cell").agg(F.count("*").alias("n"), F.array(*ends).alias("ends")).orderBy("cell").collect()
    names, box = np.array([b["cell"] for b in boxes]), np.array([b["ends"] for b in boxes])
    low, high = box[:, :dims], box[:, dims:]
    parts = F.broadcast(rows.sparkSession.createDataFrame(
        [(b["cell"], 1 + b["n"] // (2 * rows_per_tree)) for b in boxes], "cell long, parts long"))

    @F.arrow_udf("array<long>")
    def visited(place: pa.Array, bound: pa.Array) -> pa.Array:
        near = box_distances(_matrix(place), low, high) <= quantile * bound.to_numpy()[:, None]
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(near.sum(axis=1))], pa.int32()), pa.array(names[np.nonzero(near)[1]]))

    part_of = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = data.join(parts, "cell").withColumn("part", part_of)
    asked = rows.where("asks").groupBy("id").agg(F.min("v").alias("v")).withColumn("place", projected("v"))
    asked = saved(asked.withColumn("cell", cell_of("place")))
    home = asked.join(parts, "cell").select("cell", part_of.alias("part"), "id", "v", F.lit(float("inf")).alias("bound"))
    known = search_cells(dealt, home, dims, k, quantile).groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.max("gap")).alias("bound"))
    going = asked.drop("cell").join(known, F.col("id") == F.col("query_id"), "left").withColumn(
        "bound", F.coalesce("bound", F.lit(float("inf"))))
    going = going.withColumn("cell", F.explode(visited("place", "bound"))).join(parts, "cell").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    order = Window.partitionBy("query_id").orderBy("gap", "vec_id")
    return search_cells(dealt, going, dims, k, quantile).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", F.sqrt("gap").alias("score"))
