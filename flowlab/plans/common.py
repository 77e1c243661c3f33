"""Shared building blocks of the jobs: tables, records, dictionaries, truth."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.labels import collapse_label
from flowlab.operators.features import labelled_records
from flowlab.operators.joins import broadcast_if_small, dealt
from flowlab.sources.flows import FlowTables
from flowlab.workspace import dataset_root, ensure_checkpoint_dir, publish, versions

DEFAULT_SEED = 42


def tables(spark: SparkSession, table_dir: str) -> FlowTables:
    return FlowTables(spark, table_dir)


def records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct flow records with ``id`` and collapsed ``labelName``."""
    return labelled_records(tables(spark, table_dir).netflows)


def class_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """(id, capture_id, labelName) per record.

    Only the three needed columns are shuffled to drop copies, and every job
    that needs the truth uses this same plan, so Spark can reuse its shuffle.
    They are dealt first, so that no task sorts a whole file of them.
    """
    flows = tables(spark, table_dir).netflows.select("flow_id", "capture_id", "Label")
    return dealt(flows, "flow_id").dropDuplicates(["flow_id"]).select(
        F.col("flow_id").alias("id"), "capture_id", collapse_label("Label").alias("labelName"))


def label_dictionary(spark: SparkSession, table_dir: str) -> DataFrame:
    """(labelIndex, labelName, n) of the collapsed classes, by falling frequency."""
    from pyspark.sql import Window

    counts = class_names(spark, table_dir).where(F.col("labelName").isNotNull()).groupBy("labelName").agg(
        F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("labelName").asc())
    return counts.select((F.row_number().over(order) - 1).cast("double").alias("labelIndex"), "labelName", "n")


def label_dictionary_to_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """(labelName, labelIndex), ready to be joined to records by class.

    One class can hold most records, so records must never be shuffled by
    their class. The dictionary (one row per class) is checkpointed and
    broadcast after a row-count check instead.
    """
    ensure_checkpoint_dir(spark)
    dictionary = label_dictionary(spark, table_dir).select("labelName", "labelIndex").checkpoint()
    return broadcast_if_small(dictionary)


def truth(spark: SparkSession, table_dir: str) -> DataFrame:
    """(id, labelName, labelIndex, capture_id) for every record with a non-null class."""
    return class_names(spark, table_dir).where(F.col("labelName").isNotNull()).join(
        label_dictionary_to_join(spark, table_dir), "labelName"
    ).select("id", "labelName", "labelIndex", "capture_id")


def scored_set(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored predictions with their truth: one row per run and scored flow.

    Copies of a (run, flow) score count once; flows missing from the flow
    table, or without a class, are left out. Copies are dropped by an
    aggregation that combines them inside each map task before its shuffle,
    so a (run, flow) pair delivered very many times sends at most one row per
    task, never all of its copies to one task. The join with the truth then
    shuffles the deduplicated scores on the flow id; a flow has at most one
    row per run there.
    """
    scores = tables(spark, table_dir).flow_scores.select("run_id", "method", "flow_id", "prediction")
    scores = scores.dropDuplicates(["run_id", "flow_id"])
    return scores.join(truth(spark, table_dir), scores["flow_id"] == F.col("id")).select(
        "run_id", "method", "flow_id", "prediction", "labelIndex", "labelName", "capture_id"
    )


def workspace(spark: SparkSession, table_dir: str, *parts: str) -> str:
    return "/".join([dataset_root(spark, table_dir), *parts])


def save_models(spark: SparkSession, table_dir: str, name: str, **parts: PipelineModel) -> None:
    """Publish models that belong together; scorers load the version before until all parts are written."""
    def write(place: str) -> None:
        for part, model in parts.items():
            model.write().save(f"{place}/{part}")

    publish(spark, workspace(spark, table_dir, "models", name), write)


def load_models(spark: SparkSession, table_dir: str, name: str, *parts: str) -> list[PipelineModel] | None:
    """The newest complete models saved under ``name``; None if there are none."""
    folder = workspace(spark, table_dir, "models", name)
    found = versions(spark, folder)
    return [PipelineModel.load(f"{folder}/{found[-1]}/{part}") for part in parts] if found else None
