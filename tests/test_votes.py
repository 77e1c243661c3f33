"""Votes: latest vote per method, three-way referee, any-number majority."""

import datetime

from flowlab.operators import joins
from flowlab.operators.votes import majority_of_three, majority_vote, referee_join, votes_long
from flowlab.plans import common, scoring
from tests.compare import dealt_before_aggregation

T0 = datetime.datetime(2026, 3, 21)


def _scores(spark, rows):
    return spark.createDataFrame(rows, "run_id string, method string, flow_id long, prediction double, "
                                       "scored_at timestamp_ntz")


def test_latest_vote_wins_ties_by_run_id(spark):
    rows = [
        ("r1", "dt", 1, 0.0, T0), ("r2", "dt", 1, 1.0, T0 + datetime.timedelta(seconds=5)),
        ("r2", "dt", 1, 1.0, T0 + datetime.timedelta(seconds=5)),  # exact copy
        ("r3", "rf", 1, 2.0, T0), ("r4", "rf", 1, 0.0, T0),  # same time: greatest run_id
    ]
    got = {(r["id"], r["method"]): (r["prediction"], r["run_id"]) for r in votes_long(_scores(spark, rows)).collect()}
    assert got == {(1, "dt"): (1.0, "r2"), (1, "rf"): (0.0, "r4")}


def test_three_way_tie_rules(spark):
    df = spark.createDataFrame([(2.0, 0.0, 1.0), (1.0, 1.0, 0.0), (3.0, 0.0, 0.0), (1.0, 2.0, 1.0)], "a double, b double, c double")
    lowest = [r[0] for r in df.select(majority_of_three("a", "b", "c")).collect()]
    first = [r[0] for r in df.select(majority_of_three("a", "b", "c", tie="first")).collect()]
    assert lowest == [0.0, 1.0, 0.0, 1.0]
    assert first == [2.0, 1.0, 0.0, 1.0]


def test_referee_keeps_flows_all_three_scored(spark):
    rows = [("a", "dt", 1, 0.0, T0), ("b", "rf", 1, 0.0, T0), ("c", "nb_ovr", 1, 1.0, T0),
            ("a", "dt", 2, 0.0, T0), ("b", "rf", 2, 0.0, T0)]
    out = referee_join(votes_long(_scores(spark, rows))).collect()
    assert [(r["id"], r["p_dt"], r["p_rf"], r["p_nb"], r["agree"]) for r in out] == [(1, 0.0, 0.0, 1.0, False)]


def test_majority_vote_agrees_with_three_way(spark):
    rows = []
    for f in range(300):
        for m, salt in (("dt", 1), ("rf", 7), ("nb_ovr", 13)):
            rows.append(("r" + m, m, f, float((f * salt) % 3), T0))
    v = votes_long(_scores(spark, rows))
    n = {r["id"]: (r["prediction"], r["votes"], r["voters"]) for r in majority_vote(v).collect()}
    three = referee_join(v).select("id", majority_of_three("p_dt", "p_rf", "p_nb").alias("p")).collect()
    for r in three:
        assert n[r["id"]][0] == r["p"]
        assert n[r["id"]][2] == 3


def test_majority_vote_prefers_most_votes(spark):
    rows = [("r1", "a", 1, 2.0, T0), ("r2", "b", 1, 2.0, T0), ("r3", "c", 1, 0.0, T0), ("r4", "d", 1, 1.0, T0)]
    out = majority_vote(votes_long(_scores(spark, rows))).collect()
    assert [(r["prediction"], r["votes"], r["voters"]) for r in out] == [(2.0, 2, 4)]


def test_scores_of_one_file_are_not_sorted_in_one_task(spark, small_dir):
    assert dealt_before_aggregation(scoring.votes(spark, small_dir), "flow_id")


def test_classes_of_one_file_are_not_sorted_in_one_task(spark, small_dir):
    assert dealt_before_aggregation(common.class_names(spark, small_dir), "flow_id")


def _largest_part(df):
    return max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())


def _many_scores(spark):
    return spark.range(6000).selectExpr("'r' AS run_id", "'dt' AS method", "id AS flow_id", "0D AS prediction",
                                        "timestamp_ntz'2026-03-21 00:00:00' AS scored_at")


def test_tasks_line_up_a_bounded_number_of_votes(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_IN_TASK", 200)
    votes = votes_long(_many_scores(spark))
    assert votes.count() == 6000 and _largest_part(votes) < 300
    assert _largest_part(referee_join(votes, ("dt",), ("p_dt",))) < 300


def test_tasks_count_a_bounded_number_of_votes(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_IN_TASK", 200)
    counted = majority_vote(votes_long(_many_scores(spark)))
    assert counted.count() == 6000 and _largest_part(counted) < 300


def test_large_tables_are_lined_up_in_small_parts(spark):
    assert joins.parts_for(spark.range(12_000_000)) == 40
