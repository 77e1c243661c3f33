"""Jobs that split the labelled set and assign cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlab.operators.split import exact_split, fold_assign, hash_split, random_split, stratified_split
from flowlab.plans import common
from flowlab.plans.labelling import labelled_rows
from flowlab.workspace import ensure_checkpoint_dir


def _ids(spark: SparkSession, table_dir: str) -> DataFrame:
    return labelled_rows(spark, table_dir).select("id", "labelName")


def split_hash(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED,
               train_perc: float = 0.8) -> DataFrame:
    """id, labelName, part: 80/20 split, a pure function of seed and id."""
    return hash_split(_ids(spark, table_dir), seed, train_perc)


def split_stratified(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED,
                     train_perc: float = 0.8) -> DataFrame:
    """id, labelName, part: 80/20 within every class."""
    return stratified_split(_ids(spark, table_dir), seed, train_perc)


def split_exact(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED,
                train_perc: float = 0.8) -> DataFrame:
    """id, labelName, part: exactly floor(0.8 n + 0.5) train rows per class.

    The exact split reads its input four times (two counting passes, then the
    settled and the straddling rows), so the (id, labelName) pairs are
    checkpointed to the shared folder once instead of recomputing the
    labelled set each time.
    """
    ensure_checkpoint_dir(spark)
    return exact_split(_ids(spark, table_dir).checkpoint(), seed, train_perc)


def split_random(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED,
                 train_perc: float = 0.8) -> DataFrame:
    """id, labelName, part by Spark's seeded randomSplit."""
    return random_split(_ids(spark, table_dir), seed, train_perc)


def fold_assignment(spark: SparkSession, table_dir: str, num_folds: int = 3,
                    seed: int = common.DEFAULT_SEED) -> DataFrame:
    """id, fold: one of ``num_folds`` folds per labelled record."""
    return fold_assign(_ids(spark, table_dir), num_folds, seed).select("id", "fold")
