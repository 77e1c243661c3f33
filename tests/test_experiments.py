"""Experiments on several models: shared test rows, nested train parts, recorded metrics."""

import numpy as np
from flowlab.plans import common, comparisons, detector, labelling, retraining, studies
from flowlab.workspace import versions
from tests.compare import bag, dealt_before_aggregation


def test_bayes_predicts_the_likeliest_class(spark, small_dir):
    data = studies.StudyData(spark, small_dir, non_negative=True)
    rows = data.train.select("labelIndex", "features").collect()
    labels, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    classes = np.unique(labels)
    sums = np.array([x[labels == c].sum(axis=0) for c in classes])
    prior = np.log([(labels == c).sum() + 1 for c in classes]) - np.log(len(rows) + 2)
    weights = np.log(sums + 1) - np.log(sums.sum(axis=1, keepdims=True) + x.shape[1])
    test = {r["id"]: r["features"] for r in data.test.select("id", "features").collect()}
    found = studies.train_nb(spark, small_dir).collect()
    assert len(found) == len(test)
    for r in found:
        score = prior + weights @ np.array(test[r["id"]])
        own = score[np.flatnonzero(classes == r["prediction"])[0]]
        assert own >= score.max() - 1e-9 * abs(score.max())


def test_tree_on_chosen_features(spark, small_dir):
    options = {"features": ("Dur", "Proto", "Dport", "TotPkts"), "discrete": ("Proto",), "invalid": "keep", "train_perc": 0.5}
    found = studies.train_method(spark, small_dir, "dt", options=options)
    share = found.count() / common.records(spark, small_dir).count()
    assert 0.4 < share < 0.6


def test_options_of_the_study_give_the_labelled_set(spark, small_dir):
    same = labelling.labelled_set_options(spark, small_dir, studies.DEFAULT_FEATURES, studies.DISCRETE_FEATURES, "skip")
    assert bag(same) == bag(labelling.labelled_set(spark, small_dir))


def test_retraining_accuracies_and_promotions(spark, small_dir):
    rows = retraining.retrain_by_capture(spark, small_dir).orderBy("capture_id").collect()
    assert len(rows) == 11 and rows[0]["accuracy_current"] == rows[0]["accuracy_new"] and not rows[0]["promoted"]
    assert all(r["promoted"] == (r["accuracy_new"] > r["accuracy_current"]) for r in rows)
    assert sum((r["accuracy_new"] - r["majority"] - 0.03) * r["test_n"] for r in rows) >= 0
    assert {b["train_n"] - a["train_n"] - a["test_n"] for a, b in zip(rows, rows[1:])} == {0}
    published = versions(spark, common.workspace(spark, small_dir, "models", retraining.IN_SERVICE))
    assert len(published) == 1 + sum(r["promoted"] for r in rows)


def test_alarm_thresholds_match_brute_force(spark):
    rng = np.random.default_rng(5)
    scores, labels = rng.integers(0, 60, 500) / 60, rng.integers(0, 2, 500).astype(float)
    df = spark.createDataFrame(list(zip(scores.tolist(), labels.tolist())), "probability double, isBot double")
    budgets = (0.0, 0.01, 0.1, 0.5, 1.0)
    found = {r["budget"]: r["threshold"] for r in detector.alarm_thresholds(df, budgets, "isBot").collect()}
    clean = scores[labels == 0]
    assert found == {b: min(t for t in scores if (clean > t).mean() <= b) for b in budgets}


def test_bot_detector_meets_its_budget(spark, mid_dir):
    rows = detector.study_bot_detector(spark, mid_dir).orderBy("budget").collect()
    assert [r["budget"] for r in rows] == [0.001, 0.01, 0.05, 0.1]
    assert rows[2]["recall"] >= 0.6 and rows[2]["false_positive"] <= 0.12
    assert all(a["recall"] <= b["recall"] and a["threshold"] >= b["threshold"] for a, b in zip(rows, rows[1:]))


def test_hosts_are_judged_without_sorting_a_whole_file(spark, small_dir):
    assert dealt_before_aggregation(comparisons.host_detection(spark, small_dir), "flow_id")
