"""Alarms for hosts whose flows are mostly predicted as bot, while records and predictions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlab.functions.numeric import parse_start_time
from flowlab.sources.flows import FLOW_SCORES_SCHEMA
from flowlab.streaming.flows import _trigger, read_flow_stream
from flowlab.workspace import path_exists, publish, versions, withdraw

ALARM_KEYS = ("run_id", "host", "hour")
_ARRIVED = "scored boolean, flow_id long, host string, hour timestamp_ntz, run_id string, prediction double, batch long"
_KINDS = {"flows": ("flow_id", "host", "hour"), "predictions": ("flow_id", "run_id", "prediction")}
_COUNTS = "run_id string, host string, hour timestamp_ntz, flows long, bot_flows long"

# The alarms after everything has arrived, as reference SQL (DuckDB).
HOST_ALARMS_SQL = r"""
SELECT run_id, host, hour, count(*) AS flows, count(*) FILTER (WHERE prediction = 1.0) AS bot_flows
FROM (SELECT DISTINCT run_id, flow_id, prediction FROM flow_scores)
JOIN (SELECT DISTINCT flow_id, SrcAddr AS host, date_trunc('hour', TRY_CAST(replace(StartTime, '/', '-') AS TIMESTAMP)) AS hour
      FROM netflows WHERE regexp_matches(StartTime, '^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')) USING (flow_id)
WHERE hour IS NOT NULL
GROUP BY run_id, host, hour HAVING count(*) FILTER (WHERE prediction = 1.0) * 2 > count(*)
"""


def start_host_alarms(spark: SparkSession, flows: str, scores: str, output: str, checkpoint: str, bot_index: float = 1.0,
                      available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep the alarms of every run, host and hour up to date in ``output`` (read them with ``current_alarms``).

    A prediction and its flow may come in any order, and copies of either count
    once however late they are. So every flow and prediction is kept, in a narrow
    table with one folder for each batch. A batch counts the pairs that it
    completes: those of which either side came for the first time. It reads
    earlier rows only between its smallest and its largest flow id; collectors
    number records in turn, so Parquet's statistics skip most of them. A batch that
    is replayed after a failure replaces its own folders.
    """
    records = read_flow_stream(spark, flows).select(
        "flow_id", F.col("SrcAddr").alias("host"), F.date_trunc("hour", parse_start_time("StartTime")).cast("timestamp_ntz").alias("hour"))
    predictions = spark.readStream.schema(FLOW_SCORES_SCHEMA).parquet(scores).select("flow_id", "run_id", "prediction")
    arrived = records.withColumn("scored", F.lit(False)).unionByName(
        predictions.withColumn("scored", F.lit(True)), allowMissingColumns=True)
    published: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        ids = Observation()  # noted while the batch is written, so its sources are read once
        usable = batch.where("scored or hour is not null")  # not in the stream, where it would parse each start time twice
        usable.observe(ids, F.min("flow_id").alias("first"), F.max("flow_id").alias("last")).write.mode("overwrite").parquet(
            f"{output}/arrived/batch={batch_id}")
        known = _arrived(spark, output).where(
            F.col("flow_id").between(ids.get["first"], ids.get["last"]) & (F.col("batch") <= batch_id))
        first = {kind: known.where(F.col("scored") == (kind == "predictions")).groupBy(*columns).agg(
            F.min("batch").alias(f"{kind}_since")) for kind, columns in _KINDS.items()}
        pairs = first["predictions"].join(first["flows"], "flow_id").where(F.greatest("predictions_since", "flows_since") == batch_id)
        as_bot = F.count(F.when(F.col("prediction") == bot_index, 1))
        pairs.groupBy(*ALARM_KEYS).agg(F.count(F.lit(1)).alias("flows"), as_bot.alias("bot_flows")).write.mode("overwrite").parquet(
            f"{output}/counts/batch={batch_id}")
        added = spark.read.schema(_COUNTS).parquet(f"{output}/counts")
        totals = added.groupBy(*ALARM_KEYS).agg(F.sum("flows").alias("flows"), F.sum("bot_flows").alias("bot_flows"))
        alarms = totals.where(F.col("bot_flows") * 2 > F.col("flows"))
        published.append(publish(spark, f"{output}/alarms", alarms.write.parquet))
        if len(published) > 2:  # the one before the newest may still be read
            withdraw(spark, published.pop(0))

    return _trigger(arrived.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now, interval).start()


def _arrived(spark: SparkSession, output: str) -> DataFrame:
    """Every flow and prediction kept in ``output``, with the batch it came in."""
    known = spark.read.schema(_ARRIVED).parquet(f"{output}/arrived")
    for kind in _KINDS:  # older outputs also hold one table for each kind
        if path_exists(spark, f"{output}/{kind}"):
            rows = spark.read.parquet(f"{output}/{kind}").withColumn("scored", F.lit(kind == "predictions"))
            known = known.unionByName(rows, allowMissingColumns=True)
    return known


def current_alarms(spark: SparkSession, output: str) -> DataFrame:
    """(run_id, host, hour, flows, bot_flows) of the alarms that stand now."""
    found = versions(spark, f"{output}/alarms")
    return spark.read.schema(_COUNTS).parquet(f"{output}/alarms/{found[-1]}") if found else spark.createDataFrame([], _COUNTS)
