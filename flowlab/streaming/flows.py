"""Streaming ingest, scoring and class counts of delivered flow records.

Records are read from a landing folder of Parquet (or CSV) files with the
declared all-text schema. Each micro-batch is merged into its output table by
flow id: rows whose id the table already holds are left out, and the rest is
appended. So a redelivered record is recognised however late it comes, and the
stream keeps no state of its own that grows with every record seen. Tables are
partitioned by capture, and a merge reads only ids of the captures that the batch
touches, between its smallest and its largest id. Collectors number records in
turn, so Parquet's statistics skip most files written by earlier batches.

A batch that is replayed, after a failure or with a new checkpoint folder,
finds its rows in place: no record is lost or written twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlab.functions.labels import DEFAULT_CLASS_PATTERNS, collapse_label
from flowlab.operators import learners as L
from flowlab.operators.features import build_labelled_set, finite_features, labelled_records
from flowlab.sources.flows import NETFLOW_SCHEMA
from flowlab.sources.ingest import is_valid_record, typed_flows, validation_failures
from flowlab.workspace import path_exists


def read_flow_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw flow records from ``landing`` with the declared schema."""
    reader = spark.readStream.schema(NETFLOW_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(landing)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _reach(rows: DataFrame, key: str, by_capture: bool = True) -> Row:
    """Smallest and largest id of ``rows``, and their captures. Copies change none of these, so they may still be there."""
    captures = F.collect_set("capture_id") if by_capture else F.lit(None)  # a handful of sessions at a time
    return rows.agg(F.min(key), F.max(key), captures).first()


def _merge_new(rows: DataFrame, path: str, keys: tuple[str, ...], by_capture: bool = True, reach: Row | None = None) -> None:
    """Append the rows whose keys the table at ``path`` lacks. ``reach`` is theirs, or that of a table they all come from."""
    spark = rows.sparkSession
    new = rows.dropDuplicates(list(keys))
    if path_exists(spark, path):
        first, last, touched = reach or _reach(rows, keys[0], by_capture)
        known = spark.read.schema(rows.schema).parquet(path).where(F.col(keys[0]).between(first, last))
        if by_capture:
            known = known.where(F.col("capture_id").isin(touched) | F.col("capture_id").isNull())
        new = new.join(known.select(*keys), list(keys), "left_anti").select(rows.columns)
    writer = new.write.mode("append")
    (writer.partitionBy("capture_id") if by_capture else writer).parquet(path)


def start_ingest(spark: SparkSession, landing: str, typed_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = True, interval: str = "1 minute",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest delivered records into the typed flow table and the quarantine.

    Each flow_id is written at most once, to the typed table when its fields
    validate or as one quarantine row per failing field otherwise. A batch is
    read and validated once, for both tables.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("valid", is_valid_record()).persist()
        try:
            reach = _reach(checked, "flow_id")
            _merge_new(typed_flows(checked, F.col("valid")), typed_path, ("flow_id",), reach=reach)
            _merge_new(validation_failures(checked.where(~F.col("valid"))), quarantine_path, ("flow_id", "column"),
                       by_capture=False, reach=reach)
        finally:
            checked.unpersist()

    records = read_flow_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_scoring(spark: SparkSession, landing: str, features: PipelineModel, classifier: PipelineModel,
                  output: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score delivered records with stored models, once per flow_id.

    The models are loaded by the caller once and applied to every batch; the
    feature model skips records with null or unseen discrete values and
    records with non-finite features are not scored.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        recs = labelled_records(batch)
        rows = L.to_vectors(build_labelled_set(recs, features, carry=("capture_id",)).where(finite_features()))
        scored = L.transform(classifier, rows).select(
            "id", "labelName", F.col("prediction").cast("double"), "capture_id").persist()
        try:
            _merge_new(scored, output, ("id",))
        finally:
            scored.unpersist()

    records = read_flow_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_label_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       patterns=DEFAULT_CLASS_PATTERNS, available_now: bool = True, interval: str = "1 minute",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running record counts per capture and class, copies counted once.

    The class of each record is merged into a table beside ``output``; from it
    the counts of the captures that a batch touches are made anew.
    """
    seen = output.rstrip("/") + "-records"

    def write(batch: DataFrame, batch_id: int) -> None:
        classes = batch.select("flow_id", "capture_id", collapse_label("Label", patterns).alias("labelName"))
        _merge_new(classes, seen, ("flow_id",))
        touched = [r[0] for r in batch.select("capture_id").distinct().collect()]
        known = spark.read.schema(classes.schema).parquet(seen)
        counts = known.where(F.col("capture_id").isin(touched) | F.col("capture_id").isNull()).groupBy(
            "capture_id", "labelName").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("capture_id").parquet(output)

    records = read_flow_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


# Final counts of the running class-count stream, as reference SQL (DuckDB).
LABEL_COUNTS_SQL = """
SELECT capture_id, labelName, count(*) AS n FROM (
  SELECT DISTINCT flow_id, capture_id,
         CASE WHEN regexp_matches(Label, 'Bot') THEN 'bot' WHEN regexp_matches(Label, 'Normal') THEN 'normal'
              WHEN regexp_matches(Label, 'Background') THEN 'background' ELSE Label END AS labelName
  FROM netflows)
GROUP BY capture_id, labelName
"""
