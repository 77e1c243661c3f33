"""Learners on a planted-signal frame built here, with a permuted-label control.

The frame follows a known rule on Dur and Proto with 10% of labels replaced
at random; every value comes from md5 of the row id, so the frame is the
same on every run.
"""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import OneVsRest
from pyspark.sql import functions as F

from flowlab.operators import learners as L
from flowlab.operators.split import hash_split

N = 8000


def _u(tag):
    return F.conv(F.substring(F.md5(F.concat(F.lit(tag + ":"), F.col("id").cast("string"))), 1, 8), 16, 10) \
        .cast("double") / 4294967296.0


@pytest.fixture(scope="module")
def planted(spark):
    base = spark.range(N).select(
        "id", (_u("dur") * 100).alias("dur"), F.floor(_u("proto") * 3).cast("double").alias("proto"),
        (_u("pkts") * 50).alias("pkts"), (_u("bytes") * 1000).alias("bytes"),
        _u("noise").alias("noise"), F.floor(_u("rand") * 3).cast("double").alias("rand_class"))
    rule = F.when((F.col("dur") > 70) & (F.col("proto") == 0), 0.0).when(F.col("dur") < 30, 1.0).otherwise(2.0)
    label = F.when(F.col("noise") < 0.1, F.col("rand_class")).otherwise(rule)
    z = F.lit(0.0)
    df = base.select(
        "id", label.alias("labelIndex"), label.cast("string").alias("labelName"),
        F.array(F.col("dur"), F.col("proto"), z, z, z, z, F.col("pkts"), F.col("bytes"), z).alias("features"))
    split = L.with_label_metadata(L.to_vectors(hash_split(df, seed=5)), 3).cache()
    return split.where("part = 'train'"), split.where("part = 'test'")


def _acc(pred):
    return pred.select(F.avg(F.when(F.col("labelIndex") == F.col("prediction"), 1.0).otherwise(0.0))).first()[0]


def _majority(test):
    n = test.count()
    return test.groupBy("labelIndex").count().agg(F.max("count")).first()[0] / n


@pytest.mark.parametrize("make", [L.decision_tree, L.random_forest, L.logistic_ovr])
def test_learns_planted_signal_and_not_noise(planted, make):
    train, test = planted
    m = _majority(test)
    real = _acc(L.predict(L.fit(make(), train), test))
    permuted = _acc(L.predict(L.fit(make(), L.permute_labels(train, seed=3)), test))
    assert real >= m + 0.10
    assert permuted <= m + 0.03


def test_naive_bayes_roundtrip_and_floor(planted, tmp_path):
    train, test = planted
    model = L.fit(L.naive_bayes_ovr(), train)
    path = str(tmp_path / "nb")
    model.write().overwrite().save(path)
    before = L.predict(model, test).select("id", F.col("prediction").alias("a"))
    after = L.predict(PipelineModel.load(path), test).select("id", F.col("prediction").alias("b"))
    joined = before.join(after, "id")
    assert joined.count() == test.count()
    assert joined.where("a <> b").count() == 0
    assert _acc(L.predict(model, test)) >= _majority(test) - 0.10


def test_naive_bayes_reads_the_rows_once_for_all_classes(planted, monkeypatch):
    train, _ = planted
    own = L.naive_bayes_ovr().fit(train)
    seen, fitted = [], OneVsRest.fit
    monkeypatch.setattr(OneVsRest, "fit", lambda self, rows, *more: seen.append(rows.count()) or fitted(self, rows, *more))
    model = L.fit(L.naive_bayes_ovr(), train)
    assert seen == [3]  # one row for each class
    for ours, single in zip(model.stages[0].models, own.models, strict=True):
        assert np.allclose(ours.theta.toArray(), single.theta.toArray(), rtol=1e-12)
        assert np.allclose(ours.pi.toArray(), single.pi.toArray(), rtol=1e-12)


def test_naive_bayes_rejects_negative_features(planted):
    negative = L.to_vectors(planted[0].drop(L.VECTOR).withColumn("features", F.transform("features", lambda x: x - 1)))
    with pytest.raises(ValueError, match="not negative"):
        L.fit(L.naive_bayes_ovr(), negative)


def test_one_vs_rest_scores_without_python_per_row(planted):
    train, test = planted
    model = L.fit(L.logistic_ovr(maxIter=5), train)
    scored = L.predict(model, test)
    assert "EvalPython" not in scored._jdf.queryExecution().executedPlan().toString()
    own = model.transform(test).select("id", F.col("prediction").alias("p"))
    assert scored.join(own, "id").where("prediction = p").count() == test.count()


def test_fewer_learners_fit_at_once_on_more_rows():
    assert [L.fits_at_once(n) for n in (0, 1000, 50_000_000, 10**10)] == [16, 16, 3, 1]


def test_perceptron_predicts_valid_classes(planted):
    train, test = planted
    pred = L.predict(L.fit(L.perceptron(9, 3), train), test)
    assert pred.count() == test.count()
    assert pred.where((F.col("prediction") < 0) | (F.col("prediction") > 2)).count() == 0


def test_permutation_keeps_label_multiset(planted):
    train, _ = planted
    a = sorted(r[0] for r in train.select("labelIndex").collect())
    b = sorted(r[0] for r in L.permute_labels(train, seed=9).select("labelIndex").collect())
    assert a == b


def test_permutation_over_many_buckets_keeps_rows_and_labels(spark):
    rows = [(i, float(i % 3), str(i % 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, labelIndex double, labelName string")
    out = L.permute_labels(df, seed=5, rows_per_bucket=100)
    got = out.collect()
    assert sorted(r["id"] for r in got) == list(range(3000))
    assert sorted(r["labelIndex"] for r in got) == sorted(r[1] for r in rows)
    assert all(r["labelName"] == str(int(r["labelIndex"])) for r in got)
    moved = sum(1 for r in got if r["labelIndex"] != float(r["id"] % 3))
    assert moved > 1500


def test_nominal_slots_with_many_categories_train(spark):
    # 39 categories (more than the default 32 bins); even categories are class 1.
    # With two classes, categories are ordered by their class-1 share, so one
    # split separates them when the slot is nominal.
    rows = [(i, float((i % 39) % 2), f"{(i % 39) % 2}", [float(i % 39), float(i % 7)]) for i in range(390)]
    df = spark.createDataFrame(rows, "id long, labelIndex double, labelName string, features array<double>")
    vec = L.to_vectors(df, nominal={0: 39}, width=2)
    model = L.fit(L.decision_tree(maxBins=39, maxDepth=1), vec)
    assert _acc(L.predict(model, vec)) == 1.0
