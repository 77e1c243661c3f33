"""Reproducible train/test splits and cross-validation folds.

Every row draws a uniform number from a 64-bit hash of (seed, salt, id), so
membership is a pure function of the seed and the id: it does not change when
the data is repartitioned, re-ordered or re-read, and it needs no shuffle.
One draw per row is at once a Bernoulli split of the whole set and of every
class, which is how the stratified split is made in a single pass.

The exact split puts exactly ``floor(p*n + 0.5)`` rows of each class in
train. It ranks rows by their draw inside each class without a per-class
window (a class can hold most of the rows): draws are bucketed, bucket counts
are accumulated on the small count table, and only the one bucket per class
that straddles the cut is ranked row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.operators.joins import broadcast_if_small
from flowlab.workspace import ensure_checkpoint_dir

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, id_col: str = "id", salt: str = "split") -> Column:
    """Deterministic uniform draw in [0, 1) from (seed, salt, id)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(id_col))
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def hash_split(df: DataFrame, seed: int = 42, train_perc: float = 0.8, id_col: str = "id") -> DataFrame:
    """Add ``part`` ('train' or 'test'), train with probability ``train_perc``."""
    return df.withColumn(
        "part", F.when(uniform(seed, id_col) < F.lit(float(train_perc)), F.lit("train")).otherwise(F.lit("test"))
    )


def stratified_split(df: DataFrame, seed: int = 42, train_perc: float = 0.8, id_col: str = "id") -> DataFrame:
    """Per-class Bernoulli split: independent per row, so per class too."""
    return hash_split(df, seed, train_perc, id_col)


def random_split(df: DataFrame, seed: int = 42, train_perc: float = 0.8) -> DataFrame:
    """Spark's own ``randomSplit``; membership may depend on partitioning."""
    train, test = df.randomSplit([train_perc, 1.0 - train_perc], seed=seed)
    return train.withColumn("part", F.lit("train")).unionByName(test.withColumn("part", F.lit("test")))


def exact_split(df: DataFrame, seed: int = 42, train_perc: float = 0.8, class_col: str = "labelName",
                id_col: str = "id", buckets: int = 1 << 12, levels: int = 2) -> DataFrame:
    """Exactly ``floor(train_perc * n + 0.5)`` train rows per class.

    Rows are ordered by (draw, id) inside their class and the first ``take``
    rows are train. The order is found coarse to fine: at each of ``levels``
    levels the draw range still in question is cut into ``buckets`` equal
    ranges, and a count per (class, bucket) over the rows still in question
    shows which bucket holds the cut. Rows in buckets before it are train,
    rows after it are test. Only the rows of the last straddling bucket,
    about ``n / buckets**levels`` per class, are ranked by a window. The count
    tables hold at most ``buckets`` rows per class, so map-side partial
    counting stays compact however large the input is. The cut table (one row
    per class) is checkpointed at each level and broadcast after a row-count
    check, so joining every row to it never shuffles the rows by class, where
    one class could fill a task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.withColumn("_u", uniform(seed, id_col, "exact")).withColumn(
        "_c", F.coalesce(F.col(class_col).cast("string"), F.lit("\u0000null")))

    def bucket(level: int) -> Column:
        width = float(buckets) ** level
        return F.least(F.floor(F.col("_u") * width).cast("long") % F.lit(buckets), F.lit(buckets - 1))

    # cuts: one row per class with the cut bucket of every level so far, the
    # rank before the current cut bucket (_s) and the class's train count (_take).
    cuts = None
    for level in range(1, levels + 1):
        rows = keyed.select("_c", "_u")
        if cuts is not None:
            in_cut = F.lit(True)
            for j in range(1, level):
                in_cut = in_cut & (bucket(j) == F.col(f"_cut{j}"))
            rows = rows.join(cuts, "_c").where(in_cut)
        counts = rows.groupBy("_c", bucket(level).alias("_b")).agg(
            F.count(F.lit(1)).alias("_nb"),
            *([F.first("_s").alias("_s0"), F.first("_take").alias("_take")] if cuts is not None else []))
        if cuts is None:
            counts = counts.withColumn("_s0", F.lit(0)).withColumn(
                "_take", F.floor(F.sum("_nb").over(Window.partitionBy("_c")) * F.lit(float(train_perc)) + 0.5))
        before = Window.partitionBy("_c").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        found = counts.withColumn("_s", F.col("_s0") + F.coalesce(F.sum("_nb").over(before), F.lit(0))).where(
            (F.col("_s") < F.col("_take")) & (F.col("_take") <= F.col("_s") + F.col("_nb"))
        ).select("_c", F.col("_b").alias(f"_cut{level}"), "_s", "_take")
        cuts = found if cuts is None else cuts.drop("_s", "_take").join(found, "_c")
        cuts = broadcast_if_small(cuts.checkpoint())

    assigned = keyed.withColumns({f"_b{j}": bucket(j) for j in range(1, levels + 1)}).join(cuts, "_c", "left")
    settled = F.when(F.col("_cut1").isNull(), F.lit("test"))
    for j in range(1, levels + 1):
        b, cut = F.col(f"_b{j}"), F.col(f"_cut{j}")
        settled = settled.when(b < cut, F.lit("train")).when(b > cut, F.lit("test"))
    assigned = assigned.withColumn("part", settled)
    helpers = ["_u", "_c", "_s", "_take"] + [f"_b{j}" for j in range(1, levels + 1)] + [
        f"_cut{j}" for j in range(1, levels + 1)]
    rank = F.col("_s") + F.row_number().over(Window.partitionBy("_c").orderBy("_u", id_col))
    straddling = assigned.where(F.col("part").isNull()).withColumn(
        "part", F.when(rank <= F.col("_take"), F.lit("train")).otherwise(F.lit("test")))
    return assigned.where(F.col("part").isNotNull()).unionByName(straddling).drop(*helpers)


def fold_assign(df: DataFrame, num_folds: int = 3, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Add ``fold`` in [0, num_folds): one independent uniform draw per row."""
    fold = F.least((uniform(seed, id_col, "fold") * num_folds).cast("int"), F.lit(num_folds - 1))
    return df.withColumn("fold", fold)
