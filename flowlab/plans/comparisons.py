"""Jobs that compare stored scoring runs: method against method, host by host, and by how fast they notice an infection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.numeric import parse_start_time
from flowlab.operators.joins import broadcast_if_small, dealt
from flowlab.plans import common
from flowlab.plans.records import _SQL_START_OK
from flowlab.plans.scoring import _SQL_TRUTH, VOTES_LONG_SQL, votes

# ---- reference SQL (DuckDB dialect) -------------------------------------------------

COMPARE_METHODS_PAIRED_SQL = f"""
WITH v AS ({VOTES_LONG_SQL}), {_SQL_TRUTH},
s AS (SELECT v.id, v.method, v.prediction = t.labelIndex AS ok FROM v JOIN t ON v.id = t.id),
c AS (SELECT a.method AS method_a, b.method AS method_b, count(*) AS n,
             count(*) FILTER (WHERE a.ok AND b.ok) AS both_right, count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a,
             count(*) FILTER (WHERE b.ok AND NOT a.ok) AS only_b, count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS both_wrong
      FROM s a JOIN s b ON a.id = b.id AND a.method < b.method GROUP BY ALL)
SELECT *, (only_a - only_b)::DOUBLE / n AS gain,
       CASE WHEN only_a + only_b = 0 THEN 0.0 ELSE ((only_a - only_b) * (only_a - only_b))::DOUBLE / (only_a + only_b) END AS chi2
FROM c
"""

HOST_DETECTION_SQL = f"""
WITH {_SQL_TRUTH},
s AS (SELECT DISTINCT run_id, flow_id, prediction FROM flow_scores),
f AS (SELECT DISTINCT flow_id, capture_id, SrcAddr FROM netflows),
h AS (SELECT run_id, capture_id, SrcAddr,
             count(*) FILTER (WHERE prediction = (SELECT idx FROM dl WHERE v = 'bot')) * 2 > count(*) AS flagged
      FROM s JOIN f USING (flow_id) GROUP BY run_id, capture_id, SrcAddr),
l AS (SELECT DISTINCT capture_id, unnest(infected_hosts) AS SrcAddr, true AS infected FROM captures),
c AS (SELECT run_id, capture_id, count(*) AS hosts, count(infected) AS infected, count(*) FILTER (WHERE flagged) AS flagged,
             count(infected) FILTER (WHERE flagged) AS hits
      FROM h LEFT JOIN l USING (capture_id, SrcAddr) GROUP BY run_id, capture_id)
SELECT *, CASE WHEN flagged = 0 THEN 0.0 ELSE hits::DOUBLE / flagged END AS precision,
       CASE WHEN infected > 0 THEN hits::DOUBLE / infected END AS recall
FROM c
"""

DETECTION_DELAY_SQL = f"""
WITH {_SQL_TRUTH},
s AS (SELECT DISTINCT run_id, flow_id, prediction FROM flow_scores),
f AS (SELECT DISTINCT flow_id, capture_id, SrcAddr, TRY_CAST(replace(StartTime, '/', '-') AS TIMESTAMP) AS start
      FROM netflows WHERE {_SQL_START_OK}),
c AS (SELECT s.run_id, i.*, f.start, s.prediction = (SELECT idx FROM dl WHERE v = 'bot') AS alarm
      FROM infections i JOIN f ON i.capture_id = f.capture_id AND i.host = f.SrcAddr AND f.start >= i.infected_at
                               AND (i.cleaned_at IS NULL OR f.start < i.cleaned_at) JOIN s USING (flow_id))
SELECT run_id, infection_id, capture_id, host, count(*) AS flows, count(*) FILTER (WHERE alarm) AS bot_flows,
       min(start) FILTER (WHERE alarm) AS first_alarm,
       date_diff('microsecond', any_value(infected_at), min(start) FILTER (WHERE alarm)) / 1e6 AS delay
FROM c GROUP BY run_id, infection_id, capture_id, host
"""

# ---- jobs ---------------------------------------------------------------------------


def compare_methods_paired(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every two methods on the flows both have scored: who is right where, accuracy gain, McNemar's statistic.

    Flows are first counted by which methods scored them and which were right.
    There are few such patterns, so pairs of methods are formed from that small
    table and never flow by flow.
    """
    per_flow = votes(spark, table_dir).groupBy("id").agg(F.collect_list(F.struct("method", "prediction")).alias("votes"))
    truth = common.truth(spark, table_dir).select("id", "labelIndex")
    right = F.transform("votes", lambda v: F.struct(v["method"].alias("method"), (v["prediction"] == F.col("labelIndex")).alias("ok")))
    patterns = per_flow.join(truth, "id").groupBy(F.sort_array(right).alias("found")).agg(F.count(F.lit(1)).alias("flows"))
    sides = patterns.select("flows", "found", F.explode("found").alias("a")).select("flows", "a", F.explode("found").alias("b"))
    a, b = F.col("a.ok"), F.col("b.ok")
    of = lambda met: F.sum(F.when(met, F.col("flows")).otherwise(0))
    counts = sides.where("a.method < b.method").groupBy(F.col("a.method").alias("method_a"), F.col("b.method").alias("method_b")).agg(
        F.sum("flows").alias("n"), of(a & b).alias("both_right"), of(a & ~b).alias("only_a"), of(b & ~a).alias("only_b"),
        of(~a & ~b).alias("both_wrong"))
    gap, differ = F.col("only_a") - F.col("only_b"), F.col("only_a") + F.col("only_b")
    return counts.withColumns({
        "gain": gap / F.col("n"),
        "chi2": F.when(differ == 0, 0.0).otherwise(gap.cast("double") * gap / F.greatest(differ, F.lit(1)))})


def _predicted_as_bot(spark: SparkSession, table_dir: str) -> Column:
    bot = common.label_dictionary(spark, table_dir).where("labelName = 'bot'").select("labelIndex").first()
    return F.col("prediction") == F.lit(bot["labelIndex"] if bot else None).cast("double")


def host_detection(spark: SparkSession, table_dir: str) -> DataFrame:
    """Infected hosts that each run's predictions expose in each capture, and clean hosts they accuse.

    A host is flagged if more than half of its scored flows are predicted as
    bot. One host may send a large share of all flows: its counts are partial
    sums in each task before any shuffle on the host.
    """
    tables = common.tables(spark, table_dir)
    as_bot = _predicted_as_bot(spark, table_dir)
    scores = dealt(tables.flow_scores.select("run_id", "flow_id", "prediction"), "run_id", "flow_id").dropDuplicates(["run_id", "flow_id"])
    flows = dealt(tables.netflows.select("flow_id", "capture_id", "SrcAddr"), "flow_id").dropDuplicates(["flow_id"])
    hosts = scores.join(flows, "flow_id").groupBy("run_id", "capture_id", "SrcAddr").agg(
        (F.count(F.when(as_bot, 1)) * 2 > F.count(F.lit(1))).alias("is_flagged"))
    listed = tables.captures.select("capture_id", F.explode("infected_hosts").alias("SrcAddr")).distinct()
    marked = hosts.join(broadcast_if_small(listed.withColumn("listed", F.lit(True))), ["capture_id", "SrcAddr"], "left")
    counts = marked.groupBy("run_id", "capture_id").agg(
        F.count(F.lit(1)).alias("hosts"), F.count("listed").alias("infected"),
        F.count(F.when(F.col("is_flagged"), 1)).alias("flagged"), F.count(F.when(F.col("is_flagged"), F.col("listed"))).alias("hits"))
    share = lambda of: F.when(F.col(of) > 0, F.col("hits") / F.greatest(F.col(of), F.lit(1)))
    return counts.withColumns({"precision": F.coalesce(share("flagged"), F.lit(0.0)), "recall": share("infected")})


def detection_delay(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long each run takes to predict the first bot flow of an infected host, from the start of the infection.

    Only flows that an infection covers are joined with the scores. Flows whose
    start time can't be read are left out.
    """
    tables = common.tables(spark, table_dir)
    flows = tables.netflows.select("flow_id", "capture_id", F.col("SrcAddr").alias("host"), parse_start_time("StartTime").alias("start"))
    covers = (F.col("start") >= F.col("infected_at")) & (F.col("cleaned_at").isNull() | (F.col("start") < F.col("cleaned_at")))
    covered = flows.join(broadcast_if_small(tables.infections), ["capture_id", "host"]).where(covers)
    covered = covered.dropDuplicates(["flow_id", "infection_id"])
    scores = tables.flow_scores.select("run_id", "flow_id", "prediction").dropDuplicates(["run_id", "flow_id"])
    alarm = F.when(_predicted_as_bot(spark, table_dir), F.col("start"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("infected_at"), F.col("first_alarm")) / 1e6
    return covered.join(scores, "flow_id").groupBy("run_id", "infection_id", "capture_id", "host", "infected_at").agg(
        F.count(F.lit(1)).alias("flows"), F.count(alarm).alias("bot_flows"), F.min(alarm).alias("first_alarm")
    ).withColumn("delay", seconds).drop("infected_at")
