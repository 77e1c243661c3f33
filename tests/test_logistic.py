"""Logistic regressions fitted together, on rows built here: three classes follow two features, with noise."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.operators import learners as L
from flowlab.operators.split import fold_assign, uniform
from flowlab.plans import studies


@pytest.fixture(scope="module")
def rows(spark):
    a, b, off = (uniform(1, salt=s) for s in ("a", "b", "off"))
    rule = F.when(a + off / 2 > 0.9, 2).when(b + off / 2 > 0.8, 1).otherwise(0)
    made = spark.range(3000).select("id", rule.cast("double").alias(L.LABEL), rule.cast("string").alias("labelName"),
                                    F.array(a * 1e6, b, F.lit(7.0)).alias("features"))
    return fold_assign(L.to_vectors(made)).repartition(3, "id").cache()


def test_studies_fit_the_class_models_together(rows, monkeypatch):
    monkeypatch.setattr(L, "logistic_ovr", lambda **params: pytest.fail("each class has a fit of its own"))
    assert len(studies.fit_method("lr_ovr", None, rows).stages[0].models) == 3
