"""Dictionaries and running totals that never gather a feature's values in one place."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowlab.operators.dictionaries import Dictionaries
from flowlab.operators.indexing import value_dictionary
from flowlab.operators.ranking import totals_before
from tests.compare import bag


def test_totals_match_a_plain_sum(spark):
    rows = [("a" if k % 3 else "b", (k * 7919) % 1000, k % 5) for k in range(900)]
    df = spark.createDataFrame(rows, "g string, at long, n long").repartition(6)
    found = totals_before(df, "g", [F.desc("at")], ["n"])
    for g, at, n, before in found.collect():
        assert before == sum(m for h, x, m in rows if h == g and x > at)
    assert found.count() == 900 and found.columns == ["g", "at", "n", "before_n"]


def test_indexes_of_frequent_and_rare_values(spark):
    hosts = ["busy"] * 400 + [f"host{k % 150}" for k in range(450)] + [f"once{k}" for k in range(100)] + [None] * 50
    df = spark.createDataFrame([(k, h, "tcp" if k % 4 else "") for k, h in enumerate(hosts)], "id long, host string, proto string")
    found = Dictionaries.fit(df, ("host", "proto"), frequent=20)
    assert bag(found.table) == bag(value_dictionary(df, ("host", "proto")))
    order = {h: k for k, (h, _) in enumerate(sorted(Counter(h for h in hosts if h).items(), key=lambda x: (-x[1], x[0])))}
    kept = found.apply(df, ("host", "proto"), "keep").collect()
    assert len(kept) == 1000 and all(r["hostIndex"] == order.get(r["host"], len(order)) for r in kept)
    assert {(r["proto"], r["protoIndex"]) for r in kept} == {("tcp", 0.0), ("", 1.0)}
    skipped = found.apply(df, ("host",)).collect()
    assert len(skipped) == 950 and all(r["hostIndex"] == order[r["host"]] for r in skipped)
    with pytest.raises(Exception, match="no index"):
        found.apply(df, ("host",), "error").collect()


def test_a_feature_with_very_many_values(spark, tmp_path):
    n = 2_000_000
    df = spark.range(n).select("id", F.concat(F.lit("h"), F.col("id").cast("string")).alias("host"))
    Dictionaries.fit(df, ("host",)).save(str(tmp_path / "d"))
    found = Dictionaries.load(spark, str(tmp_path / "d"))
    r = found.apply(df, ("host",)).agg(F.count("*"), F.countDistinct("hostIndex"), F.min("hostIndex"), F.max("hostIndex")).first()
    assert tuple(r) == (n, n, 0.0, n - 1.0)
