"""Splits and folds: determinism, completeness, exact counts, tolerances."""

import math

from pyspark.sql import functions as F

from flowlab.operators.split import exact_split, fold_assign, hash_split, random_split, stratified_split


def _frame(spark, n=5000):
    return spark.range(n).select(F.col("id"), F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b")
                                 .otherwise("c").alias("labelName"))


def test_hash_split_same_under_repartition(spark):
    df = _frame(spark)
    a = {r["id"]: r["part"] for r in hash_split(df, 7).collect()}
    b = {r["id"]: r["part"] for r in hash_split(df.repartition(5).orderBy(F.desc("id")), 7).collect()}
    assert a == b
    c = {r["id"]: r["part"] for r in hash_split(df, 8).collect()}
    assert a != c


def test_split_within_tolerance_per_class(spark):
    df = _frame(spark, 20000)
    counts = stratified_split(df, 3).groupBy("labelName").agg(
        F.count("*").alias("n"), F.sum(F.when(F.col("part") == "train", 1).otherwise(0)).alias("t")).collect()
    for r in counts:
        assert abs(r["t"] - 0.8 * r["n"]) <= 4 * math.sqrt(0.16 * r["n"]) + 1


def test_exact_split_counts_and_determinism(spark):
    df = _frame(spark, 3003).unionByName(spark.createDataFrame([(99999, "solo")], "id long, labelName string"))
    out = exact_split(df, 11, buckets=64)
    per = out.groupBy("labelName").agg(F.count("*").alias("n"),
                                      F.sum(F.when(F.col("part") == "train", 1).otherwise(0)).alias("t")).collect()
    for r in per:
        assert r["t"] == math.floor(0.8 * r["n"] + 0.5)
    again = exact_split(df.repartition(7), 11, buckets=64)
    assert sorted(out.collect()) == sorted(again.collect())
    assert out.count() == df.count()


def test_exact_split_matches_ranking_whole_classes(spark):
    from pyspark.sql import Window

    from flowlab.operators.split import uniform

    rows = [(i, ["a", "b", None, "c"][i % 4] if i % 7 else "a") for i in range(2500)] + [(5000, "one"), (5001, None)]
    df = spark.createDataFrame(rows, "id long, labelName string")
    cls = F.coalesce(F.col("labelName"), F.lit("<null>"))
    w = Window.partitionBy(cls).orderBy(uniform(4, "id", "exact"), "id")
    brute = df.withColumn("_r", F.row_number().over(w)).withColumn("_n", F.count("*").over(Window.partitionBy(cls)))
    brute = brute.select("id", F.when(F.col("_r") <= F.floor(F.col("_n") * 0.7 + 0.5), "train")
                         .otherwise("test").alias("part"))
    want = {r["id"]: r["part"] for r in brute.collect()}
    for buckets, levels in [(4, 1), (8, 2), (16, 3), (4096, 2)]:
        got = {r["id"]: r["part"] for r in exact_split(df, 4, 0.7, buckets=buckets, levels=levels).collect()}
        assert got == want, (buckets, levels)


def test_random_split_is_complete_and_disjoint(spark):
    df = _frame(spark)
    out = random_split(df, 5)
    assert out.count() == df.count() and out.select("id").distinct().count() == df.count()


def test_folds(spark):
    n = 9000
    out = fold_assign(_frame(spark, n), 3, seed=2)
    counts = {r["fold"]: r["count"] for r in out.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2}
    for c in counts.values():
        assert abs(c - n / 3) <= 4 * math.sqrt(2 * n / 9) + 1


def test_split_exact_job_over_tables(spark, small_dir):
    from flowlab.plans.labelling import labelled_rows
    from flowlab.plans.splitting import split_exact

    out = split_exact(spark, small_dir)
    ids = labelled_rows(spark, small_dir).select("id", "labelName")
    assert out.count() == ids.count() == out.select("id").distinct().count()
    per = out.groupBy("labelName").agg(F.count("*").alias("n"),
                                      F.sum(F.when(F.col("part") == "train", 1).otherwise(0)).alias("t")).collect()
    for r in per:
        assert r["t"] == math.floor(0.8 * r["n"] + 0.5)


def test_train_fit_drops_copies_once_before_the_split(spark, tmp_path, monkeypatch):
    from flowlab.plans import labelling
    from flowlab.sources.flows import NETFLOW_SCHEMA

    plans = []

    def split(df, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return exact_split(df, **options)

    def flow(k, proto="tcp", label="flow=Background"):
        # Made-up flow record for the test.
        return (k, 11, None, None, "1.5", proto, None, None, "->", None, None, "CON", None, "n/a", "", "60", "40", label)

    monkeypatch.setattr(labelling, "exact_split", split)
    rows = [flow(k) for k in range(20)] * 2 + [flow(20, proto=None), flow(21, label=None), flow(22, "udp", "rare"), flow(None), flow(None)]
    spark.createDataFrame(rows, NETFLOW_SCHEMA).write.parquet(str(tmp_path / "netflows.parquet"))
    out = labelling.labelled_set_train_fit(spark, str(tmp_path)).collect()
    assert sorted(r["id"] for r in out) == [*range(20), 22]
    # The record without an id counts in its class, though it is not returned.
    assert sum(r["part"] == "train" for r in out if r["id"] < 20) in (16, 17)
    assert {tuple(r["features"]) for r in out if r["id"] < 20} == {(1.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 60.0, 40.0)}
    assert len(plans) == 1 and "Aggregate" not in plans[0] and "Join" not in plans[0]
