"""Whiten embeddings by the principal components of their distinct values."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.llm.common import stored


def steps_of(vector: Column, steps: int) -> Column:
    """Each component in whole steps of 1/``steps``, rounded down; null unless all are finite and fit an int."""
    scaled = F.transform(vector, lambda c: c.cast("double") * steps)
    fine = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < float(1 << 31), F.lit(False)))
    return F.when(fine, F.transform(scaled, lambda c: F.floor(c).cast("int")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added(rows: DataFrame, vector: str, weight: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray],
          kind: type) -> np.ndarray:
    """Sum of the matrices that ``part`` makes of each batch of vectors and weights.

    Each task adds up its own batches; the sums are then added row by row of the
    matrix, so no task holds more than one such row from each other task.
    """
    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if len(b):
                own = part(_matrix(b.column(0)), b.column(1).to_numpy()).astype(kind)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array([x.tobytes() for x in total])],
                                             ["line", "v"])

    def across(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, kind) for x in table["v"].to_pylist())
        return pa.table({"line": table["line"][:1], "v": pa.array([total.tobytes()])})

    schema = "line long, v binary"
    found = rows.select(vector, weight).mapInArrow(inside, schema).groupBy("line").applyInArrow(across, schema).collect()
    return np.stack([np.frombuffer(r["v"], kind) for r in sorted(found, key=lambda r: r["line"])])


def moments(rows: DataFrame, vector: str, weight: str, kind: type) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sums, covariance) of the weighted vectors; they are centred before they are multiplied."""
    counted = added(rows, vector, weight, lambda x, w: np.r_[w.sum().astype(kind), w.astype(kind) @ x.astype(kind)][None], kind)[0]
    n, sums = int(counted[0]), counted[1:]
    mean = sums / n

    def product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ (centred * w[:, None])

    return n, sums, added(rows, vector, weight, product, float) / n


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4,
           steps: int = 256, by_count: bool = False) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) of every usable vector.

    Components are first rounded down to ``steps`` steps a unit, and equal
    vectors are fitted once, or as often as they occur if ``by_count``. ``n`` is
    the sum of these weights. ``whitened`` has the vector's places along the
    first principal components, each with variance 1, and ``explained`` their
    shares of the variance; components without variance are left out.
    ``deviation`` is the squared distance from the mean times n squared, exact,
    or null where a long can't hold it. ``identity_error`` says how far the
    covariance of the fitted whitened vectors is from the identity at most.

    Vectors that are null, empty or hold null, non-finite or immense components
    take no part, nor do those whose length isn't the usual one. Repeated rows
    and null ids are whitened like any others.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), steps_of(F.col(vector_column), steps).alias("x")).where(F.size("x") > 0)
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, n long, deviation long, whitened array<double>, "
                                                        "explained array<double>, identity_error double")
    rows = stored(rows.where(F.size("x") == usual["width"]))
    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("times")).withColumn(
        "weight", F.col("times") if by_count else F.lit(1).cast("long")))
    n, sums, covariance = moments(distinct, "x", "weight", np.int64)
    spread, axes = np.linalg.eigh(covariance)
    spread, axes = spread[::-1], axes[:, ::-1]
    kept = [k for k in range(min(components, len(spread))) if spread[k] > spread[0] * len(spread) * 1e-15]
    mean, turn = sums / n, axes[:, kept] / np.sqrt(spread[kept])
    explained = spread[kept] / np.trace(covariance) if kept else spread[:0]
    kind = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    @F.arrow_udf("struct<deviation:long,whitened:array<double>>")
    def places(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        most = n * int(np.abs(x.astype(np.int64)).max(initial=0)) + int(np.abs(sums).max())
        exact = np.int64 if most**2 * x.shape[1] < 2**63 else object  # Python's integers have no limit
        off = ((n * x.astype(exact) - sums.astype(exact)) ** 2).sum(axis=1).tolist()
        return pa.array([{"deviation": d if d < 2**63 else None, "whitened": w}
                         for d, w in zip(off, ((x - mean) @ turn).tolist())], kind)

    done = stored(distinct.withColumn("p", places("x")).select("x", "times", "weight", "p.*"))
    error = np.abs(moments(done, "whitened", "weight", float)[2] - np.eye(len(kept))).max() if kept else 0.0
    # A thousand vectors at most can each be more than a thousandth of all rows. They go to every task; no other is a hot key.
    often = F.col("times") > rows.count() / 1000
    common = F.broadcast(done.where(often).drop("times", "weight"))
    rare = rows.join(common.select("x"), "x", "left_anti").join(done.where(~often).drop("times", "weight"), "x")
    return rows.join(common, "x").unionByName(rare).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"))
