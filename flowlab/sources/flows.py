"""Readers for the study's tables, with declared schemas.

Flow records are read with a declared schema: every measured field is text,
exactly as the collector exports it, and nothing is inferred. Parquet is the
default; CSV exports (with or without a header line) are read with the same
schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.operators.joins import dealt
from flowlab.sources.exports import read_by_header

# Text fields of a bidirectional flow record, in export order.
FLOW_TEXT_FIELDS = (
    "StartTime", "Dur", "Proto", "SrcAddr", "Sport", "Dir", "DstAddr", "Dport",
    "State", "sTos", "dTos", "TotPkts", "TotBytes", "SrcBytes", "Label",
)

NETFLOW_SCHEMA = T.StructType(
    [
        T.StructField("flow_id", T.LongType()),
        T.StructField("capture_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in FLOW_TEXT_FIELDS]
)

CAPTURES_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("capture_name", T.StringType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("bot_family", T.StringType()),
    T.StructField("infected_hosts", T.ArrayType(T.StringType())),
    T.StructField("note", T.StringType()),
])

FLOW_SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("flow_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

RUN_METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

TUNING_STEPS_SCHEMA = T.StructType([
    T.StructField("tuning_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("call", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("param_values", T.ArrayType(T.StringType())),
])

INFECTIONS_SCHEMA = T.StructType([
    T.StructField("infection_id", T.LongType()),
    T.StructField("capture_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("infected_at", T.TimestampNTZType()),
    T.StructField("cleaned_at", T.TimestampNTZType()),
])

# The nine default study features, in vector order, and the discrete ones.
DEFAULT_FEATURES = ("Dur", "Proto", "Dir", "State", "sTos", "dTos", "TotPkts", "TotBytes", "SrcBytes")
DISCRETE_FEATURES = ("Proto", "Dir", "State")


def read_flows(spark: SparkSession, path: str, fmt: str = "parquet", header: bool = True) -> DataFrame:
    """Read raw flow records with the declared all-text schema; a CSV header says which column is which."""
    reader = spark.read.schema(NETFLOW_SCHEMA)
    if fmt == "csv":
        if header:
            return read_by_header(spark, path, NETFLOW_SCHEMA, multi_line=False, escape="\\")
        return reader.option("mode", "FAILFAST").csv(path)
    return reader.format(fmt).load(path)


def read_collector_csv(spark: SparkSession, path: str, keys: Sequence[str] = FLOW_TEXT_FIELDS,
                       header: bool = True) -> DataFrame:
    """Load a collector's plain export, which has no record number: ``id`` and the text fields.

    The id is a hash of the columns in ``keys``, so a record keeps it on every
    run, wherever its line stands. Lines equal in the keys are one record (the
    smallest of them, should other columns differ). Empty fields are null; other
    text is kept as exported. Quoted fields may hold line breaks, so one file is
    read by one task: export large deliveries as many files.
    """
    text = T.StructType([T.StructField(name, T.StringType()) for name in FLOW_TEXT_FIELDS])
    lines = (spark.read.schema(text).option("header", header).option("multiLine", True).option("escape", '"')
             .option("mode", "FAILFAST").csv(path))
    fields = lines.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in FLOW_TEXT_FIELDS])
    named = fields.select(F.sha2(F.to_json(F.struct(*keys)), 256).alias("id"), F.struct(*FLOW_TEXT_FIELDS).alias("r"))
    return dealt(named, "id").groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*")


class FlowTables:
    """The study's tables in one folder (``<root>/<name>.parquet``)."""

    SCHEMAS = {
        "netflows": NETFLOW_SCHEMA,
        "captures": CAPTURES_SCHEMA,
        "flow_scores": FLOW_SCORES_SCHEMA,
        "run_metrics": RUN_METRICS_SCHEMA,
        "tuning_steps": TUNING_STEPS_SCHEMA,
        "infections": INFECTIONS_SCHEMA,
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        schema = self.SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    @property
    def netflows(self) -> DataFrame:
        return self.table("netflows")

    @property
    def captures(self) -> DataFrame:
        return self.table("captures")

    @property
    def flow_scores(self) -> DataFrame:
        return self.table("flow_scores")

    @property
    def tuning_steps(self) -> DataFrame:
        return self.table("tuning_steps")

    @property
    def infections(self) -> DataFrame:
        return self.table("infections")

    @property
    def run_metrics(self) -> DataFrame:
        return self.table("run_metrics")


def distinct_records(flows: DataFrame, key: str = "flow_id") -> DataFrame:
    """One row per record: redelivered copies share ``key`` and are identical."""
    return flows.dropDuplicates([key])


def preview(flows: DataFrame, n: int = 10, key: str = "flow_id") -> DataFrame:
    """The ``n`` records with the smallest key, in key order, raw columns.

    The keys are found first, from the key column alone; only the records that
    hold one of these ``n`` keys are read in full.
    """
    keys = flows.select(key).distinct().orderBy(key).limit(n)
    return distinct_records(flows.join(F.broadcast(keys), key, "left_semi"), key).orderBy(key)


def select_features(flows: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                    label_col: str = "Label", id_col: str = "flow_id") -> DataFrame:
    """Project each record to ``id``, raw ``label`` and the feature texts."""
    missing = [c for c in (id_col, label_col, *features) if c not in flows.columns]
    if missing:
        raise ValueError(f"columns not in the flow table: {missing}")
    return distinct_records(flows, id_col).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), *[F.col(c) for c in features]
    )
