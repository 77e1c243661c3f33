"""How far the features of new captures have moved from those a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.numeric import number_or_zero
from flowlab.operators.features import CONTINUOUS_FEATURES
from flowlab.operators.ranking import totals_before
from flowlab.plans import common
from flowlab.plans.records import _sql_value
from flowlab.sources.flows import DISCRETE_FEATURES, distinct_records

TRAINING_CAPTURES = (11, 12, 13, 14, 15, 16)

# ---- reference SQL (DuckDB dialect) -------------------------------------------------

FEATURE_DRIFT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM netflows),
x AS ({" UNION ALL ".join([f"SELECT capture_id, '{f}' AS feature, coalesce({_sql_value(f)}, 0.0) + 0.0 AS v FROM r" for f in CONTINUOUS_FEATURES])}),
y AS (SELECT capture_id IN (11, 12, 13, 14, 15, 16) AS old, * FROM x WHERE NOT isnan(v)),
c AS (SELECT DISTINCT capture_id FROM r WHERE capture_id NOT IN (11, 12, 13, 14, 15, 16)),
p AS (SELECT c.capture_id, feature, v, count(*) FILTER (WHERE NOT old) AS a, count(*) FILTER (WHERE old) AS b
      FROM c JOIN y ON y.old OR y.capture_id = c.capture_id GROUP BY ALL),
s AS (SELECT capture_id, feature, sum(a) OVER w AS a, sum(b) OVER w AS b, sum(a) OVER g AS n, sum(b) OVER g AS m
      FROM p WINDOW w AS (PARTITION BY capture_id, feature ORDER BY v), g AS (PARTITION BY capture_id, feature)),
d AS ({" UNION ALL ".join([f"SELECT capture_id, '{f}' AS feature, {f} AS v FROM r" for f in DISCRETE_FEATURES])}),
q AS (SELECT c.capture_id, feature, v, count(*) FILTER (WHERE d.capture_id = c.capture_id) AS a,
             count(*) FILTER (WHERE d.capture_id IN (11, 12, 13, 14, 15, 16)) AS b
      FROM c JOIN d ON d.capture_id IN (11, 12, 13, 14, 15, 16) OR d.capture_id = c.capture_id GROUP BY ALL),
t AS (SELECT *, sum(a) OVER g AS n, sum(b) OVER g AS m FROM q WINDOW g AS (PARTITION BY capture_id, feature))
SELECT capture_id, feature, CAST(max(n) AS BIGINT) AS n, max(abs(a / n - b / m)) AS drift FROM s GROUP BY ALL
UNION ALL SELECT capture_id, feature, CAST(max(n) AS BIGINT), sum(abs(a / n - b / m)) / 2 FROM t GROUP BY ALL
"""

# ---- jobs ---------------------------------------------------------------------------


def feature_drift(spark: SparkSession, table_dir: str, trained_on: Sequence[int] = TRAINING_CAPTURES) -> DataFrame:
    """(capture_id, feature, n, drift): how differently each feature is distributed in each later capture, from 0 to 1.

    For a continuous feature it is the greatest gap between the two cumulative
    distributions, for a discrete one half the sum of the gaps between the
    shares of its values. Records are first counted by value, with one count for
    each capture, so the values are put in order once for all captures. A
    feature nearly unique to each record is still ordered by many tasks.
    """
    records = distinct_records(common.tables(spark, table_dir).netflows)
    captures = sorted(r[0] for r in records.select("capture_id").distinct().collect())  # a handful of sessions
    later = [c for c in captures if c not in trained_on]
    value = lambda name: (F.lit(None).cast("double") if name in DISCRETE_FEATURES else number_or_zero(name) + 0.0).alias("x")
    text = lambda name: (F.col(name) if name in DISCRETE_FEATURES else F.lit(None)).cast("string").alias("text")
    slots = F.array(*[F.struct(F.lit(f).alias("feature"), value(f), text(f)) for f in (*CONTINUOUS_FEATURES, *DISCRETE_FEATURES)])
    counts = records.select("capture_id", F.inline(slots)).where("x is null or not isnan(x)").groupBy("feature", "x", "text").agg(
        F.count(F.when(F.col("capture_id").isin(list(trained_on)), 1)).alias("old"),
        *[F.count(F.when(F.col("capture_id") == c, 1)).alias(f"n{c}") for c in later])
    names = ["old", *[f"n{c}" for c in later]]
    ordered = totals_before(counts, "feature", [F.col("x"), F.col("text")], names)
    sums = counts.groupBy("feature").agg(*[F.sum(n).alias(f"all_{n}") for n in names])
    rows = ordered.join(F.broadcast(sums), "feature")  # one row for each feature
    discrete = F.col("feature").isin(list(DISCRETE_FEATURES))

    def share(name: str):
        own = F.when(discrete, F.col(name)).otherwise(F.col(name) + F.col(f"before_{name}"))
        return F.when(F.col(f"all_{name}") > 0, own / F.greatest(F.col(f"all_{name}"), F.lit(1)))

    gaps = F.array(*[F.struct(F.lit(c).cast("long").alias("capture_id"), F.col(f"all_n{c}").alias("n"),
                              F.abs(share(f"n{c}") - share("old")).alias("gap")) for c in later])
    every = spark.createDataFrame([(c, f) for c in later for f in (*CONTINUOUS_FEATURES, *DISCRETE_FEATURES)],
                                  "capture_id long, feature string")
    if not later:
        return every.select("*", F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("drift"))
    found = rows.select("feature", F.inline(gaps)).groupBy("capture_id", "feature", "n").agg(
        F.max("gap").alias("most"), (F.sum("gap") / 2).alias("half"))
    drift = F.when(discrete, F.col("half")).otherwise(F.col("most"))
    return every.join(found, ["capture_id", "feature"], "left").select(
        "capture_id", "feature", F.coalesce("n", F.lit(0)).alias("n"), drift.alias("drift"))
