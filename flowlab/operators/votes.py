"""Votes of several classifiers per flow and their majority decision.

Stored predictions become one long vote table (one vote per flow and method,
from the method's latest run that scored the flow). The three-voter referee
lines the votes up per flow with one aggregation keyed by flow id instead of
two joins: the same result for unique votes, one shuffle instead of three.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.operators.joins import dealt, parts_for

REFEREE_METHODS = ("dt", "rf", "nb_ovr")


def votes_long(scores: DataFrame) -> DataFrame:
    """(id, method, prediction, run_id): each method's latest vote per flow.

    Latest means greatest scored_at, ties by greatest run_id. Copies and older
    runs are reduced where they were dealt, before all votes of a flow meet. The
    result is partitioned by flow in parts of bounded size, so what lines up or
    counts a flow's votes needs no further shuffle.
    """
    parts = parts_for(scores)
    vote = F.struct("scored_at", "run_id", "prediction")
    reduced = dealt(scores, "flow_id", "method", parts=parts).groupBy(
        "flow_id", "method", F.spark_partition_id().alias("part")).agg(F.max(vote).alias("v"))
    latest = reduced.select("flow_id", "method", "v").repartition(parts, "flow_id").groupBy("flow_id", "method").agg(
        F.max("v").alias("v"))
    return latest.select(
        F.col("flow_id").alias("id"), "method", F.col("v.prediction").alias("prediction"), F.col("v.run_id").alias("run_id")
    )


def referee_join(votes: DataFrame, methods: Sequence[str] = REFEREE_METHODS,
                 names: Sequence[str] = ("p_dt", "p_rf", "p_nb")) -> DataFrame:
    """One row per flow voted on by every method: id, one column per voter, agree."""
    picked = votes.where(F.col("method").isin(list(methods)))
    aggs = [F.max(F.when(F.col("method") == m, F.col("prediction"))).alias(n) for m, n in zip(methods, names)]
    complete = [F.max(F.col("method") == m).alias(f"_has_{n}") for m, n in zip(methods, names)]
    lined = picked.groupBy("id").agg(*aggs, *complete)
    agree = F.lit(True)
    for n in names[1:]:
        agree = agree & (F.col(names[0]) == F.col(n))
    return lined.where(" and ".join(f"_has_{n}" for n in names)).select("id", *names, agree.alias("agree"))


def majority_of_three(a, b, c, tie: str = "lowest") -> Column:
    """The value two voters share; on a three-way tie the lowest (or first)."""
    a, b, c = (F.col(x) if isinstance(x, str) else x for x in (a, b, c))
    fallback = F.least(a, b, c) if tie == "lowest" else a
    if tie not in ("lowest", "first"):
        raise ValueError("tie must be 'lowest' or 'first'")
    return F.when((a == b) | (a == c), a).when(b == c, b).otherwise(fallback)


def referee_vote(joined: DataFrame, truth: DataFrame, tie: str = "lowest",
                 names: Sequence[str] = ("p_dt", "p_rf", "p_nb")) -> DataFrame:
    """(prediction, id, labelIndex, labelName): the voted set with its truth.

    ``truth`` holds one row per id (id, labelIndex, labelName); flows without
    truth keep null truth columns.
    """
    voted = joined.select(majority_of_three(*names, tie=tie).alias("prediction"), "id")
    return voted.join(truth.select("id", "labelIndex", "labelName"), "id", "left").select(
        "prediction", "id", "labelIndex", "labelName"
    )


def majority_vote(votes: DataFrame) -> DataFrame:
    """(id, prediction, votes, voters) over any number of voters per flow.

    The winner has the most votes; equal counts go to the lowest value. Both
    aggregations are keyed by id, so the vote table is shuffled once.
    """
    per_value = votes.groupBy("id", "prediction").agg(F.count(F.lit(1)).alias("votes"))
    best = per_value.groupBy("id").agg(
        F.max(F.struct(F.col("votes"), (-F.col("prediction")).alias("neg"))).alias("w"),
        F.sum("votes").alias("voters"),
    )
    return best.select("id", (-F.col("w.neg")).alias("prediction"), F.col("w.votes").alias("votes"), "voters")
