"""Quality metrics of predictions, computed from one confusion table.

Rows are counted once per (group, true class, prediction); everything else is
arithmetic on that small table, so every run (or every run and capture) is
evaluated by the same two aggregations whatever its size.

Definitions, for a group with N scored rows and a true class l:
precision = tp / predicted (0 if nothing predicted l), recall = tp / actual,
f1 = 2pr / (p + r) (0 if both are 0), false positive rate = fp / (N - actual)
(NaN for a single true class), true positive rate = recall. Whole-group
metrics weight each true class by actual / N. Classes only ever predicted get
no per-class row and add nothing to the weighted sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL_METRICS = (("Precision", "precision"), ("Recall", "recall"), ("F1", "f1"),
                 ("FalsePositive", "false_positive"), ("TruePositive", "true_positive"))
GENERAL_METRICS = (("Accuracy", "accuracy"), ("F1", "f1"), ("wFalsePositive", "w_false_positive"),
                   ("wTruePositive", "w_true_positive"), ("wPrecision", "w_precision"), ("wRecall", "w_recall"))
EVALUATOR_METRICS = (("accuracy", "accuracy"), ("f1", "f1"), ("weightedPrecision", "w_precision"),
                     ("weightedRecall", "w_recall"))


def confusion(pred: DataFrame, keys: Sequence[str] = ("run_id",), label_col: str = "labelIndex",
              prediction_col: str = "prediction", named: bool = False) -> DataFrame:
    """(keys..., labelIndex, prediction, n) over rows with a non-null truth; ``named`` keeps ``labelName`` too."""
    return (
        pred.where(F.col(label_col).isNotNull())
        .groupBy(*keys, *(["labelName"] if named else []), F.col(label_col).alias("labelIndex"), F.col(prediction_col).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def per_label(conf: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """(keys..., labelIndex, actual, N, tp, precision, recall, f1, false_positive, true_positive).

    One aggregation: every confusion cell adds its count to ``actual`` (and
    ``tp`` when correct) of its true class and to ``predicted`` of its
    predicted class. N comes from a window over the group's classes. A named
    confusion table gives named rows.
    """
    keys = list(keys)
    n = F.col("n")
    named = ["labelName"] if "labelName" in conf.columns else []
    credit = F.array(
        F.struct(F.col("labelIndex").alias("c"), n.alias("a"),
                 F.when(F.col("labelIndex") == F.col("prediction"), n).otherwise(F.lit(0).cast("long")).alias("t"),
                 F.lit(0).cast("long").alias("p"), *[F.col(c).alias("name") for c in named]),
        F.struct(F.col("prediction").alias("c"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("t"),
                 n.alias("p"), *[F.lit(None).cast("string").alias("name") for _ in named]),
    )
    stats = conf.select(*keys, F.inline(credit)).groupBy(*keys, F.col("c").alias("labelIndex")).agg(
        F.sum("a").alias("actual"), F.sum("t").alias("tp"), F.sum("p").alias("predicted"),
        *[F.max("name").alias(c) for c in named])
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    m = stats.withColumn("N", F.sum("actual").over(group)).where(F.col("actual") > 0)
    precision = F.when(F.col("predicted") == 0, F.lit(0.0)).otherwise(F.col("tp") / F.col("predicted"))
    recall = F.col("tp") / F.col("actual")
    m = m.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)).otherwise(
        2.0 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    fpr = F.when(F.col("N") == F.col("actual"), F.lit(float("nan"))).otherwise(
        (F.col("predicted") - F.col("tp")) / (F.col("N") - F.col("actual"))
    )
    return m.select(
        *keys, "labelIndex", *named, "actual", "N", "tp", "precision", "recall", f1.alias("f1"),
        fpr.alias("false_positive"), F.col("recall").alias("true_positive"),
    )


def general_from_labels(pl: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Whole-group metrics from per-class rows (weights actual / N)."""
    keys = list(keys)
    w = F.col("actual") / F.col("N")
    return pl.groupBy(*keys).agg(
        F.first("N").cast("long").alias("n"),
        (F.sum("tp") / F.first("N")).alias("accuracy"),
        F.sum(w * F.col("f1")).alias("f1"),
        F.sum(w * F.col("false_positive")).alias("w_false_positive"),
        F.sum(w * F.col("true_positive")).alias("w_true_positive"),
        F.sum(w * F.col("precision")).alias("w_precision"),
        F.sum(w * F.col("recall")).alias("w_recall"),
    )


def general(conf: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """(keys..., n, accuracy, f1, w_false_positive, w_true_positive, w_precision, w_recall)."""
    return general_from_labels(per_label(conf, keys), keys)


def metrics_long(conf: DataFrame, label_names: DataFrame | None = None, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """(keys..., scope, label, metric, value): per-class and general metrics, long form.

    ``label_names`` maps labelIndex to labelName (one row per index); a named
    confusion table needs none.
    """
    keys = list(keys)
    stats = per_label(conf, keys)
    pl = stats if label_names is None else stats.join(label_names.select("labelIndex", "labelName"), "labelIndex", "left")
    label_rows = pl.select(
        *keys, F.lit("label").alias("scope"), F.col("labelName").alias("label"),
        F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value"))
                           for name, c in LABEL_METRICS])),
    )
    gen = general_from_labels(stats, keys)
    general_rows = gen.select(
        *keys, F.lit("general").alias("scope"), F.lit("general").alias("label"),
        F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value"))
                           for name, c in GENERAL_METRICS])),
    )
    return label_rows.unionByName(general_rows)


def evaluator_values(conf: DataFrame, keys: Sequence[str] = ("run_id",),
                     metric_names: Sequence[str] = tuple(n for n, _ in EVALUATOR_METRICS)) -> DataFrame:
    """(keys..., metricName, value): the single-number evaluator per metric name."""
    lookup = dict(EVALUATOR_METRICS)
    unknown = [m for m in metric_names if m not in lookup]
    if unknown:
        raise ValueError(f"unsupported metric names: {unknown}")
    gen = general(conf, keys)
    return gen.select(
        *keys,
        F.inline(F.array(*[F.struct(F.lit(m).alias("metricName"), F.col(lookup[m]).alias("value"))
                           for m in metric_names])),
    )


def evaluate_label(pred: DataFrame, label: str = "bot", keys: Sequence[str] = ("run_id",),
                   label_name_col: str = "labelName") -> DataFrame:
    """(keys..., label, n, accuracy) on the rows whose true class is ``label``."""
    kept = pred.where(F.col(label_name_col) == F.lit(label))
    return kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("labelIndex") == F.col("prediction"), 1.0).otherwise(0.0)).alias("accuracy"),
    ).select(*keys, F.lit(label).alias("label"), "n", "accuracy")
