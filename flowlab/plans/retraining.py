"""Decide when a retrained model replaces the one in service."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import learners as L
from flowlab.plans import common, studies

IN_SERVICE = "in_service"  # name of the published models that scorers load


def retrain_by_capture(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED) -> DataFrame:
    """One row for each capture but the first: accuracy of the tree in service and of one trained on all earlier captures.

    The new tree goes into service for the next capture if it was more accurate.
    It is published when complete, so scorers always find a model. Both trees'
    predictions are written; the accuracies come from them.
    """
    data = studies.StudyData(spark, table_dir, seed, carry=("capture_id",))
    sizes = {r["capture_id"]: r["count"] for r in data.split.groupBy("capture_id").count().collect()}  # a handful of sessions
    captures = common.tables(spark, table_dir).captures.orderBy("started_at", "capture_id").select("capture_id").collect()
    order = [r["capture_id"] for r in captures if r["capture_id"] in sizes]
    folder = common.workspace(spark, table_dir, "predictions", f"retrain-{uuid.uuid4().hex[:12]}")
    rows, current = [], None
    for k, capture in enumerate(order[1:], 1):
        new = L.fit(L.decision_tree(), data.split.where(F.col("capture_id").isin(order[:k])))
        if current is None:
            current = new
            common.save_models(spark, table_dir, IN_SERVICE, features=data.model, classifier=current)
        own = data.split.where(F.col("capture_id") == capture)
        scored = current.transform(own).select("id", L.LABEL, "labelName", L.VECTOR, F.col("prediction").alias("current"))
        place = f"{folder}/capture_id={capture}"
        new.transform(scored).select("id", L.LABEL, "labelName", "current", F.col("prediction").alias("new")).write.parquet(place)
        written = spark.read.parquet(place)
        right = lambda c: F.count(F.when(F.col(c) == F.col(L.LABEL), 1))
        counts = written.groupBy(L.LABEL).agg(F.count(F.lit(1)).alias("n"), right("current").alias("a"), right("new").alias("b"))
        found = counts.agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.sum("a").alias("a"), F.sum("b").alias("b")).first()
        better = found["b"] > found["a"]
        rows.append((capture, sum(sizes[c] for c in order[:k]), found["n"], found["most"] / found["n"], found["a"] / found["n"],
                     found["b"] / found["n"], better))
        if better:
            current = new
            common.save_models(spark, table_dir, IN_SERVICE, features=data.model, classifier=current)
    return spark.createDataFrame(rows, "capture_id long, train_n long, test_n long, majority double, accuracy_current double, "
                                       "accuracy_new double, promoted boolean")
