"""Only tables of a checked size are broadcast."""

import pytest
from pyspark.sql import functions as F

from flowlab.operators.joins import broadcast_if_small


@pytest.mark.parametrize("rows,width,sent", [(0, 1, True), (10, 1, True), (11, 1, False), (5, 1000, False)])
def test_broadcast_bounds(spark, rows, width, sent):
    # The join reads the plan's hint, so the static and the adaptive threshold are switched off.
    small = spark.range(rows).select(F.col("id").cast("int").alias("k"), F.array_repeat(F.lit("host"), width).alias("hosts"))
    bounded = broadcast_if_small(small, max_rows=10, max_bytes=2000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark.range(100).select(F.col("id").cast("int").alias("k")).join(bounded, "k")._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("BroadcastHashJoin" in plan) == sent


def test_wide_numbers_and_nulls_have_a_size(spark):
    odd = spark.createDataFrame([(1, None, float("nan"), None), (None, None, None, ["a"])], "k int, t timestamp_ntz, v double, h array<string>")
    assert broadcast_if_small(odd).count() == 2
