"""A bot detector whose alarm threshold follows from the false alarms that an operator can bear."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import learners as L
from flowlab.operators.dictionaries import Dictionaries
from flowlab.operators.features import feature_array, finite_features
from flowlab.operators.ranking import totals_before
from flowlab.operators.split import stratified_split
from flowlab.plans import common
from flowlab.workspace import ensure_checkpoint_dir, publish

FEATURES = ("Dur", "Proto", "State", "DstAddr", "Dport", "TotPkts", "TotBytes", "SrcBytes")
DISCRETE = ("Proto", "State", "DstAddr", "Dport")
BUDGETS = (0.001, 0.01, 0.05, 0.1)


def alarm_thresholds(scores: DataFrame, budgets: Sequence[float], label: str, score: str = "probability") -> DataFrame:
    """(budget, threshold): for each budget the lowest score above which at most this share of the rows labelled 0.0 lies.

    The scores are counted by value first and then ordered by range over many tasks.
    """
    clean = F.count(F.when(F.col(label) == 0, 1))
    counts = scores.groupBy(score).agg(clean.alias("clean")).withColumn("all", F.lit(0))
    total = max(scores.agg(clean).first()[0], 1)
    above = totals_before(counts, "all", [F.desc(score)], ["clean"])
    options = F.explode(F.array(*[F.lit(float(b)) for b in budgets])).alias("budget")
    return above.select(score, "before_clean", options).where(F.col("before_clean") / total <= F.col("budget")).groupBy(
        "budget").agg(F.min(score).alias("threshold"))


def study_bot_detector(spark: SparkSession, table_dir: str, features: Sequence[str] = FEATURES, discrete: Sequence[str] = DISCRETE,
                       budgets: Sequence[float] = BUDGETS, label: str = "isBot", seed: int = common.DEFAULT_SEED) -> DataFrame:
    """Train a forest to tell bot flows from all others; one row for each budget of false alarms.

    Each threshold is found on the train part, its precision, recall and false
    alarms on the test part. Hosts and ports are features too: their
    dictionaries are tables, which grow with the data and never come to the
    driver. Dictionaries and forest are published together, and the test part's
    probabilities are written.
    """
    recs = common.records(spark, table_dir)
    dictionaries = Dictionaries.fit(recs, discrete)
    rows = dictionaries.apply(recs.where("labelName is not null"), discrete, "keep").select(
        "id", (F.col("labelName") == "bot").cast("double").alias(label), feature_array(features, discrete).alias("features"))
    ensure_checkpoint_dir(spark)
    split = L.to_vectors(stratified_split(rows.where(finite_features()), seed)).checkpoint()
    model = L.fit(L.random_forest(labelCol=label), split.where("part = 'train'"))

    def write(place: str) -> None:
        dictionaries.save(f"{place}/dictionaries")
        model.write().save(f"{place}/classifier")

    publish(spark, common.workspace(spark, table_dir, "models", "bot_detector"), write)
    path = common.workspace(spark, table_dir, "predictions", f"bot_detector-{uuid.uuid4().hex[:12]}")
    is_bot = F.get(vector_to_array("probability"), F.lit(1))  # absent if no row of the train part is a bot's
    model.transform(split).select("id", "part", label, F.coalesce(is_bot, F.lit(0.0)).alias("probability")).write.partitionBy(
        "part").parquet(path)
    scored = spark.read.parquet(path)
    thresholds = alarm_thresholds(scored.where("part = 'train'"), budgets, label).collect()  # one for each budget
    tested = scored.where("part = 'test'").groupBy("probability").agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("bots"), F.count(F.when(F.col(label) == 0, 1)).alias("others"))
    alarm = F.col("probability") > F.col("threshold")
    options = F.array(*[F.struct(F.lit(r["budget"]).alias("budget"), F.lit(r["threshold"]).alias("threshold")) for r in thresholds])
    found = tested.select("*", F.inline(options)).groupBy("budget", "threshold").agg(
        *[F.coalesce(F.sum(F.when(alarm, F.col(c))), F.lit(0)).alias(f"hit_{c}") for c in ("bots", "others")],
        F.sum("bots").alias("bots"), F.sum("others").alias("others"))
    alarms = F.col("hit_bots") + F.col("hit_others")
    share = lambda part, whole: F.when(whole > 0, part / F.greatest(whole, F.lit(1)))
    return found.select("budget", "threshold", alarms.alias("alarms"), F.coalesce(share(F.col("hit_bots"), alarms), F.lit(0.0)).alias("precision"),
                        share(F.col("hit_bots"), F.col("bots")).alias("recall"),
                        share(F.col("hit_others"), F.col("others")).alias("false_positive"))
