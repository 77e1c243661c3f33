"""Jobs over raw flow records: scan, preview, projection, checks, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.labels import collapse_label
from flowlab.functions.numeric import is_bad_number, number_or_zero
from flowlab.operators.joins import broadcast_if_small
from flowlab.plans import common
from flowlab.sources.flows import NETFLOW_SCHEMA, distinct_records, preview, select_features
from flowlab.sources.ingest import (
    NUMERIC_FIELDS,
    TYPED_FLOW_COLUMNS,
    ingest,
    write_ingest,
)

FLOW_COLUMNS = tuple(f.name for f in NETFLOW_SCHEMA.fields)

# Numeric text rules shared by the reference SQL below (DuckDB dialect).
_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_SPECIAL = r"'^[+-]?(nan|inf|infinity)$'"


def _sql_is_number(c: str) -> str:
    return f"(regexp_matches(trim({c}), {_NUM}) OR regexp_matches(lower(trim({c})), {_SPECIAL}))"


def _sql_is_bad(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND NOT {_sql_is_number(c)})"


def _sql_value(c: str) -> str:
    return f"CASE WHEN {_sql_is_number(c)} THEN CAST(trim({c}) AS DOUBLE) END"


_SQL_START_OK = (r"(StartTime IS NOT NULL AND regexp_matches(StartTime, "
                 r"'^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$') "
                 r"AND TRY_CAST(replace(StartTime, '/', '-') AS TIMESTAMP) IS NOT NULL)")

SCAN_FLOWS_SQL = "SELECT * FROM netflows"

PREVIEW_SQL = "SELECT DISTINCT * FROM netflows ORDER BY flow_id LIMIT 10"

SELECT_FEATURES_SQL = """
SELECT DISTINCT flow_id AS id, Label AS label, Dur, Proto, Dir, State, sTos, dTos, TotPkts, TotBytes, SrcBytes
FROM netflows
"""

CHECK_UNIQUE_ID_SQL = """
SELECT flow_id, count(*) AS copies,
       count(DISTINCT row(capture_id, received_at, StartTime, Dur, Proto, SrcAddr, Sport, Dir, DstAddr, Dport,
                          State, sTos, dTos, TotPkts, TotBytes, SrcBytes, Label)) = 1 AS identical
FROM netflows GROUP BY flow_id HAVING count(*) > 1
"""

ID_FANOUT_SQL = """
SELECT StartTime AS id, count(*) AS n, count(*) * count(*) * count(*) AS join_rows
FROM (SELECT DISTINCT flow_id, StartTime FROM netflows)
WHERE StartTime IS NOT NULL GROUP BY StartTime HAVING count(*) > 1
"""

TO_NUMERIC_SQL = (
    "SELECT flow_id, "
    + ", ".join(f"coalesce({_sql_value(raw)}, 0.0) AS {typed}" for raw, typed in NUMERIC_FIELDS)
    + ", CAST(" + " + ".join(f"CASE WHEN {_sql_is_bad(raw)} THEN 1 ELSE 0 END" for raw, _ in NUMERIC_FIELDS)
    + " AS INTEGER) AS bad_count FROM (SELECT DISTINCT * FROM netflows)"
)

VALIDATE_FLOWS_SQL = (
    " UNION ALL ".join(
        f"SELECT flow_id, '{raw}' AS \"column\", {raw} AS value FROM (SELECT DISTINCT * FROM netflows) "
        f"WHERE {_sql_is_bad(raw)}" for raw, _ in NUMERIC_FIELDS
    )
    + " UNION ALL SELECT flow_id, 'StartTime' AS \"column\", StartTime AS value "
      f"FROM (SELECT DISTINCT * FROM netflows) WHERE NOT {_SQL_START_OK}"
)

INGEST_FLOWS_SQL = (
    "SELECT flow_id, capture_id, received_at, CAST(replace(StartTime, '/', '-') AS TIMESTAMP) AS start_time, "
    + f"{_sql_value('Dur')} AS dur, Proto AS proto, SrcAddr AS src_addr, Sport AS sport, Dir AS dir, "
    + "DstAddr AS dst_addr, Dport AS dport, State AS state, "
    + ", ".join(f"{_sql_value(raw)} AS {typed}" for raw, typed in NUMERIC_FIELDS if raw != "Dur")
    + ", Label AS label FROM (SELECT DISTINCT * FROM netflows) WHERE " + _SQL_START_OK + " AND "
    + " AND ".join(f"NOT {_sql_is_bad(raw)}" for raw, _ in NUMERIC_FIELDS)
)

_SQL_LABEL = ("CASE WHEN regexp_matches(Label, 'Bot') THEN 'bot' WHEN regexp_matches(Label, 'Normal') THEN 'normal' "
              "WHEN regexp_matches(Label, 'Background') THEN 'background' ELSE Label END")

CLASS_BALANCE_BY_CAPTURE_SQL = f"""
WITH r AS (SELECT DISTINCT flow_id, capture_id, {_SQL_LABEL} AS labelName FROM netflows),
c AS (SELECT capture_id, labelName, count(*) AS n FROM r GROUP BY capture_id, labelName)
SELECT c.capture_id, k.capture_name, c.labelName, CAST(c.n AS BIGINT) AS n,
       c.n / sum(c.n) OVER (PARTITION BY c.capture_id) AS share
FROM c LEFT JOIN captures k ON k.capture_id = c.capture_id
"""

INFECTED_HOST_CHECK_SQL = f"""
WITH r AS (SELECT DISTINCT flow_id, capture_id, SrcAddr, DstAddr, {_SQL_LABEL} AS labelName FROM netflows)
SELECT k.capture_id,
       CAST(count(r.flow_id) FILTER (WHERE r.labelName = 'bot') AS BIGINT) AS bot_flows,
       CAST(count(r.flow_id) FILTER (WHERE r.labelName = 'bot' AND (list_contains(k.infected_hosts, r.SrcAddr)
            OR list_contains(k.infected_hosts, r.DstAddr))) AS BIGINT) AS bot_infected,
       CAST(count(r.flow_id) FILTER (WHERE (r.labelName IS NULL OR r.labelName <> 'bot')
            AND (list_contains(k.infected_hosts, r.SrcAddr) OR list_contains(k.infected_hosts, r.DstAddr)))
            AS BIGINT) AS other_infected
FROM captures k LEFT JOIN r ON r.capture_id = k.capture_id
GROUP BY k.capture_id
"""

HOST_ACTIVITY_SQL = f"""
WITH r AS (SELECT DISTINCT flow_id, capture_id, SrcAddr, DstAddr, {_SQL_LABEL} AS labelName FROM netflows),
a AS (SELECT capture_id, SrcAddr AS src_addr, count(*) AS flows,
             count(*) FILTER (WHERE labelName = 'bot') AS bot_flows, count(DISTINCT DstAddr) AS peers
      FROM r GROUP BY capture_id, SrcAddr),
l AS (SELECT DISTINCT capture_id, unnest(infected_hosts) AS h FROM captures)
SELECT a.capture_id, a.src_addr, CAST(a.flows AS BIGINT) AS flows, CAST(a.bot_flows AS BIGINT) AS bot_flows,
       CAST(a.bot_flows AS DOUBLE) / a.flows AS bot_share, CAST(a.peers AS BIGINT) AS peers,
       l.h IS NOT NULL AS listed
FROM a LEFT JOIN l ON l.capture_id = a.capture_id AND l.h = a.src_addr
"""


def scan_flows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw flow records with the declared all-text schema, copies included."""
    return common.tables(spark, table_dir).netflows


def preview_flows(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records by flow_id, raw columns."""
    return preview(common.tables(spark, table_dir).netflows, n)


def select_study_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, raw label and the nine default feature texts per record."""
    return select_features(common.tables(spark, table_dir).netflows)


def check_unique_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """flow_ids held by several rows, their copy count and whether copies are identical.

    ``min`` and ``max`` of the whole row (as a struct) are partial aggregates;
    they are null-safe equal exactly when every copy is the same row.
    """
    flows = common.tables(spark, table_dir).netflows
    row = F.struct(*[c for c in FLOW_COLUMNS if c != "flow_id"])
    return flows.groupBy("flow_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    ).where(F.col("copies") > 1).select("flow_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def id_fanout(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repeated StartTime texts and the rows a three-way join on them would yield."""
    recs = distinct_records(common.tables(spark, table_dir).netflows).select("flow_id", "StartTime")
    wide = F.col("n").cast("decimal(12,0)")  # its cube fits decimal(38,0), where a bigint overflows from n = 2,097,152
    counts = recs.where(F.col("StartTime").isNotNull()).groupBy("StartTime").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1).select(
        F.col("StartTime").alias("id"), "n", (wide * wide * wide).alias("join_rows")
    )


def to_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    """The six continuous fields as doubles (missing and bad as 0.0) and bad_count."""
    recs = distinct_records(common.tables(spark, table_dir).netflows)
    bad = sum((F.when(is_bad_number(raw), 1).otherwise(0) for raw, _ in NUMERIC_FIELDS), F.lit(0))
    return recs.select(
        "flow_id", *[number_or_zero(raw).alias(typed) for raw, typed in NUMERIC_FIELDS],
        bad.cast("int").alias("bad_count"),
    )


def validate_flows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every failing (record, field) with the raw text."""
    return ingest(common.tables(spark, table_dir).netflows)[1]


def ingest_flows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the typed, de-duplicated flow table and its quarantine; return the table."""
    typed_path = common.workspace(spark, table_dir, "flows_typed")
    quarantine_path = common.workspace(spark, table_dir, "flows_quarantine")
    write_ingest(common.tables(spark, table_dir).netflows, typed_path, quarantine_path)
    return spark.read.parquet(typed_path).select(*TYPED_FLOW_COLUMNS)


def host_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per capture and source host: flows, bot flows, bot share, distinct peers, listed as infected.

    Hosts with a high bot share that the capture does not list are candidate
    infected hosts. One host may send a large share of all flows; its counts
    are partial sums per task, and its distinct peers are counted after a
    first aggregation on (host, peer), so no task holds all of its flows.
    """
    flows = common.tables(spark, table_dir).netflows.select("flow_id", "capture_id", "SrcAddr", "DstAddr", "Label")
    recs = flows.dropDuplicates(["flow_id"]).select(
        "capture_id", F.col("SrcAddr").alias("src_addr"), "DstAddr", collapse_label("Label").alias("labelName"))
    is_bot = F.coalesce(F.col("labelName") == "bot", F.lit(False))
    per_host = recs.groupBy("capture_id", "src_addr").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(F.when(is_bot, 1).otherwise(0)).cast("long").alias("bot_flows"),
        F.countDistinct("DstAddr").alias("peers"),
    )
    listed = common.tables(spark, table_dir).captures.select(
        "capture_id", F.explode("infected_hosts").alias("src_addr")).distinct().withColumn("listed", F.lit(True))
    return per_host.join(broadcast_if_small(listed), ["capture_id", "src_addr"], "left").select(
        "capture_id", "src_addr", "flows", "bot_flows", (F.col("bot_flows") / F.col("flows")).alias("bot_share"),
        "peers", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


def class_balance_by_capture(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records per capture and class, with the class share of the capture."""
    counts = common.records(spark, table_dir).groupBy("capture_id", "labelName").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("capture_id").agg(F.sum("n").alias("_total"))
    captures = broadcast_if_small(common.tables(spark, table_dir).captures.select("capture_id", "capture_name"))
    return counts.join(totals, "capture_id").join(captures, "capture_id", "left").select(
        "capture_id", "capture_name", "labelName", "n", (F.col("n") / F.col("_total")).alias("share"))


def infected_host_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per capture: bot flows, those touching a listed infected host, and other flows touching one."""
    recs = common.records(spark, table_dir).select("capture_id", "SrcAddr", "DstAddr", "labelName")
    captures = common.tables(spark, table_dir).captures.select("capture_id", "infected_hosts")
    hosts = broadcast_if_small(captures)
    joined = recs.join(hosts, "capture_id")
    involved = F.coalesce(
        F.array_contains("infected_hosts", F.col("SrcAddr")) | F.array_contains("infected_hosts", F.col("DstAddr")),
        F.lit(False),
    )
    is_bot = F.coalesce(F.col("labelName") == "bot", F.lit(False))
    counts = joined.groupBy("capture_id").agg(
        F.sum(F.when(is_bot, 1).otherwise(0)).alias("bot_flows"),
        F.sum(F.when(is_bot & involved, 1).otherwise(0)).alias("bot_infected"),
        F.sum(F.when(~is_bot & involved, 1).otherwise(0)).alias("other_infected"),
    )
    return captures.select("capture_id").join(counts, "capture_id", "left").select(
        "capture_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("bot_flows", "bot_infected", "other_infected")]
    )


