"""Ledger cleaning, comparison and idempotent merges into the partitioned table."""

import datetime
import math

import pytest
from flowlab.workspace import publish, versions, withdraw

T = datetime.datetime(2026, 1, 5)
SCHEMA = "run_id string, started_at timestamp_ntz, method string, scope string, label string, metric string, value double"


def _ledger(spark):
    rows = [
        ("00000061", T, "dt", "label", "bot", "Recall", 0.9),
        ("00000061", T, "dt", "label", "bot", "Recall", 0.9),  # exact copy
        ("00000061", T, "dt", "label", "bot", "Precision", None),
        ("00000061", T, "dt", "label", "bot", "Precision", 0.7),  # non-null beats null
        ("00000061", T, "dt", "label", "bot", "F1", 0.5),
        ("00000061", T, "dt", "label", "bot", "F1", float("nan")),  # NaN counts as largest
        ("00000061", T, "dt", "general", "general", "Accuracy", None),
        ("r2", T + datetime.timedelta(days=1), "dt", "general", "general", "Accuracy", 0.8),
        ("r3", T, "rf", "general", "general", "Accuracy", 0.7),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _bag(df):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
                  key=repr)


def test_versions_are_read_when_complete(spark, tmp_path):
    folder = str(tmp_path / "v")

    def half(place: str) -> None:
        spark.range(2).write.parquet(place)
        raise RuntimeError("lost")

    first = publish(spark, folder, spark.range(1).write.parquet)
    with pytest.raises(RuntimeError):
        publish(spark, folder, half)
    assert [f"{folder}/{v}" for v in versions(spark, folder)] == [first]
    second = publish(spark, folder, spark.range(3).write.parquet)
    withdraw(spark, first)
    assert [f"{folder}/{v}" for v in versions(spark, folder)] == [second] and spark.read.parquet(second).count() == 3
