"""Confusion-based metrics against Spark's own MulticlassMetrics, and edge cases."""

import math

import pytest
from pyspark.mllib.evaluation import MulticlassMetrics
from pyspark.sql import functions as F

from flowlab.operators.metrics import confusion, evaluate_label, evaluator_values, general, metrics_long, per_label


def _pred(spark):
    rows = []
    pattern = [(0, 0, 40), (0, 1, 5), (0, 2, 3), (1, 1, 20), (1, 0, 4), (2, 2, 10), (2, 1, 6), (2, 3, 2), (0, 3, 1)]
    i = 0
    for y, p, n in pattern:
        for _ in range(n):
            rows.append(("run", i, float(y), float(p)))
            i += 1
    return spark.createDataFrame(rows, "run_id string, id long, labelIndex double, prediction double")


def test_matches_spark_multiclass_metrics(spark):
    pred = _pred(spark)
    mm = MulticlassMetrics(pred.select(F.col("prediction"), F.col("labelIndex")).rdd.map(tuple))
    conf = confusion(pred)
    pl = {r["labelIndex"]: r for r in per_label(conf).collect()}
    assert sorted(pl) == [0.0, 1.0, 2.0]
    for lab, r in pl.items():
        assert r["precision"] == pytest.approx(mm.precision(lab))
        assert r["recall"] == pytest.approx(mm.recall(lab))
        assert r["f1"] == pytest.approx(mm.fMeasure(lab))
        assert r["false_positive"] == pytest.approx(mm.falsePositiveRate(lab))
        assert r["true_positive"] == pytest.approx(mm.truePositiveRate(lab))
    g = general(conf).first()
    assert g["accuracy"] == pytest.approx(mm.accuracy)
    assert g["f1"] == pytest.approx(mm.weightedFMeasure())
    assert g["w_false_positive"] == pytest.approx(mm.weightedFalsePositiveRate)
    assert g["w_true_positive"] == pytest.approx(mm.weightedTruePositiveRate)
    assert g["w_precision"] == pytest.approx(mm.weightedPrecision)
    assert g["w_recall"] == pytest.approx(mm.weightedRecall)
    assert g["w_recall"] == pytest.approx(g["accuracy"])
    assert conf.agg(F.sum("n")).first()[0] == pred.count()


def test_single_class_false_positive_is_nan(spark):
    pred = spark.createDataFrame([("r", 0.0, 0.0), ("r", 0.0, 0.0)], "run_id string, labelIndex double, prediction double")
    pl = per_label(confusion(pred)).first()
    assert math.isnan(pl["false_positive"])
    assert math.isnan(general(confusion(pred)).first()["w_false_positive"])


def test_predicted_only_class_has_no_row(spark):
    pred = spark.createDataFrame([("r", 0.0, 3.0), ("r", 1.0, 1.0)], "run_id string, labelIndex double, prediction double")
    labels = sorted(r["labelIndex"] for r in per_label(confusion(pred)).collect())
    assert labels == [0.0, 1.0]
    pl0 = [r for r in per_label(confusion(pred)).collect() if r["labelIndex"] == 0.0][0]
    assert pl0["precision"] == 0.0 and pl0["f1"] == 0.0


def test_long_form_names_and_evaluator(spark):
    pred = _pred(spark)
    names = spark.createDataFrame([(0.0, "background"), (1.0, "bot"), (2.0, "normal")], "labelIndex double, labelName string")
    long = metrics_long(confusion(pred), names)
    metrics = {(r["scope"], r["label"], r["metric"]) for r in long.collect()}
    assert ("label", "bot", "FalsePositive") in metrics and ("general", "general", "wPrecision") in metrics
    assert len(metrics) == 3 * 5 + 6
    ev = {r["metricName"]: r["value"] for r in evaluator_values(confusion(pred)).collect()}
    g = general(confusion(pred)).first()
    assert ev == {"accuracy": g["accuracy"], "f1": g["f1"], "weightedPrecision": g["w_precision"],
                  "weightedRecall": g["w_recall"]}


def test_evaluate_label_equals_recall(spark):
    pred = _pred(spark).withColumn("labelName", F.when(F.col("labelIndex") == 1.0, "bot").otherwise("other"))
    acc = evaluate_label(pred, "bot").first()["accuracy"]
    recall = [r["recall"] for r in per_label(confusion(pred)).collect() if r["labelIndex"] == 1.0][0]
    assert acc == pytest.approx(recall)


def test_scored_set_counts_a_hot_copy_group_once(spark, tmp_path):
    """One (run, flow) score delivered 500 times over many files counts once."""
    import datetime

    from flowlab.plans.scoring import confusion_matrix
    from flowlab.sources.flows import FLOW_SCORES_SCHEMA, NETFLOW_SCHEMA

    t = datetime.datetime(2026, 3, 2, 2, 0, 0)
    flows = []
    for i in range(6):
        label = "flow=From-Botnet-V1" if i % 2 else "flow=Background-Web"
        flows.append((i, 1, t, "2026/03/02 02:00:00", "1", "tcp", "a", "1", "->", "b", "2", "S", "0", "0",
                      "1", "1", "1", label))
    flows += flows[:2]  # repeated deliveries of the flow table too
    spark.createDataFrame(flows, NETFLOW_SCHEMA).write.parquet(str(tmp_path / "netflows.parquet"))
    hot = [("r1", "dt", 1, 1.0, t)] * 500  # exact copies of the (r1, flow 1) score below
    rest = [("r1", "dt", i, float(i % 2), t) for i in range(6)] + [("r2", "rf", i, 1.0, t) for i in range(6)]
    spark.createDataFrame(hot + rest, FLOW_SCORES_SCHEMA).repartition(12).write.parquet(
        str(tmp_path / "flow_scores.parquet"))
    got = {(r["run_id"], r["labelIndex"], r["prediction"]): r["n"]
           for r in confusion_matrix(spark, str(tmp_path)).collect()}
    # odd flows are bot (index 1.0), even flows background (0.0, first of the tied classes by name)
    assert got == {("r1", 0.0, 0.0): 3, ("r1", 1.0, 1.0): 3, ("r2", 0.0, 1.0): 3, ("r2", 1.0, 1.0): 3}
