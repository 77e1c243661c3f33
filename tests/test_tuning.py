"""Cross-validation on rows built here: labels follow two features, with one row in ten off the rule."""
from pyspark.sql import functions as F

from flowlab.operators import learners as L
from flowlab.operators.split import fold_assign, uniform


def _rows(spark):
    a, b, off = (uniform(1, salt=s) for s in ("a", "b", "off"))
    rule = (F.floor(a * 6) + F.floor(b * 4)) % 3
    rows = spark.range(3000).select("id", F.when(off < 0.1, 2).otherwise(rule).cast("double").alias(L.LABEL),
                                    F.array(a, b).alias("features"))
    return fold_assign(L.with_label_metadata(L.to_vectors(rows), 3)).repartition(2, "id").cache()


def test_a_cut_tree_predicts_as_one_grown_to_that_depth(spark):
    rows = _rows(spark)
    deep = L.fit(L.decision_tree(maxDepth=7), rows)
    for depth in (0, 3, 7):
        own = L.fit(L.decision_tree(maxDepth=depth), rows).transform(rows).select("id", F.col("prediction").alias("own"))
        assert L.transform_cut(deep, rows, depth).join(own, "id").where("prediction != own").count() == 0
