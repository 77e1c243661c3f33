"""Classifiers of the study, all Spark ML estimators distributed by Spark.

Decision tree, random forest, one-vs-rest multinomial naive Bayes, one-vs-rest
logistic regression and a multilayer perceptron, with the study's default
parameters. They read the labelled set's ``features`` array through
``array_to_vector``; indexed discrete slots are ordinary numbers (ordinal)
unless nominal slots are declared, in which case the tree sees them as
unordered categories.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    NaiveBayesModel,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flowlab.operators.split import uniform

LABEL = "labelIndex"
VECTOR = "vector"

# Default parameters of each learner in the study.
TREE_DEFAULTS = dict(maxDepth=5, maxBins=32, minInstancesPerNode=1, minInfoGain=0.0, impurity="gini",
                     maxMemoryInMB=256, cacheNodeIds=False, checkpointInterval=10)
FOREST_DEFAULTS = dict(TREE_DEFAULTS, numTrees=20, featureSubsetStrategy="auto")
NAIVE_BAYES_DEFAULTS = dict(smoothing=1.0, modelType="multinomial")
LOGISTIC_DEFAULTS = dict(maxIter=100, regParam=0.0, elasticNetParam=0.0, tol=1e-6, fitIntercept=True,
                         threshold=0.5, standardization=True)
PERCEPTRON_DEFAULTS = dict(maxIter=5, tol=1e-4, seed=1, blockSize=128)


# Training rows that concurrent fits may hold in memory together, about 100 bytes each.
ROWS_IN_MEMORY = 150_000_000

# The columns that each learner reads unless told otherwise.
COLUMNS = dict(featuresCol=VECTOR, labelCol=LABEL)


def decision_tree(**params) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(**{**COLUMNS, **TREE_DEFAULTS, **params})


def random_forest(seed: int | None = 7, **params) -> RandomForestClassifier:
    extra = {} if seed is None else {"seed": seed}
    return RandomForestClassifier(**{**COLUMNS, **FOREST_DEFAULTS, **extra, **params})


def fits_at_once(rows: int, most: int = 16) -> int:
    """How many learners may fit on ``rows`` rows at a time: each keeps them in memory while it iterates."""
    return max(1, min(most, ROWS_IN_MEMORY // max(1, rows)))


def naive_bayes_ovr(parallelism: int = 4, **params) -> OneVsRest:
    """One binary model per class, fitted up to ``parallelism`` at a time (same models as one by one)."""
    return _one_vs_rest(NaiveBayes(**{**COLUMNS, **NAIVE_BAYES_DEFAULTS, **params}), parallelism)


def logistic_ovr(parallelism: int = 4, **params) -> OneVsRest:
    """One binary model per class, fitted up to ``parallelism`` at a time (same models as one by one)."""
    return _one_vs_rest(LogisticRegression(**{**COLUMNS, **LOGISTIC_DEFAULTS, **params}), parallelism)


def _one_vs_rest(classifier, parallelism: int) -> OneVsRest:
    return OneVsRest(classifier=classifier, featuresCol=classifier.getFeaturesCol(), labelCol=classifier.getLabelCol(),
                     parallelism=parallelism)


def perceptron(num_features: int, num_classes: int, hidden: Sequence[int] = (5, 5), **params):
    layers = [int(num_features), *[int(h) for h in hidden], int(num_classes)]
    return MultilayerPerceptronClassifier(**{**COLUMNS, **PERCEPTRON_DEFAULTS, "layers": layers, **params})


def scaled_perceptron(num_features: int, num_classes: int, features: str = "features", maxIter: int = 200, **params) -> list:
    """Stages that bring every feature to a common scale and train a perceptron on it.

    Logarithms of the magnitudes come first, so that values of 1e19 don't flatten
    all others; then each feature gets mean 0 and variance 1 over the training rows.
    """
    slots = [f"signum({features}[{k}]) * ln(1 + abs({features}[{k}])) AS log_{k}" for k in range(num_features)]
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(slots)} FROM __THIS__"),
        VectorAssembler(inputCols=[f"log_{k}" for k in range(num_features)], outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="scaled", withMean=True),
        perceptron(num_features, num_classes, featuresCol="scaled", maxIter=maxIter, **params),
    ]


def binned_bayes(num_features: int, discrete: Sequence[int], features: str = "features", bins: int = 32, **params) -> list:
    """Stages that train one-vs-rest naive Bayes on which range, or which discrete value, each feature has.

    A continuous feature is cut at the quantiles of the training rows, so only
    the order of its values counts, never their magnitude. ``discrete`` has the
    slots whose values are kept apart.
    """
    slots = [f"slot_{k}" for k in range(num_features)]
    ranges = [f"range_{k}" for k in range(num_features) if k not in discrete]
    found = [f"range_{k}" if k not in discrete else f"slot_{k}" for k in range(num_features)]
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(f'{features}[{k}] AS slot_{k}' for k in range(num_features))} FROM __THIS__"),
        QuantileDiscretizer(inputCols=[f"slot_{x[6:]}" for x in ranges], outputCols=ranges, numBuckets=bins, handleInvalid="keep"),
        OneHotEncoder(inputCols=found, outputCols=[f"is_{s}" for s in slots], handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[f"is_{s}" for s in slots], outputCol="ranges"),
        naive_bayes_ovr(featuresCol="ranges", **params),
    ]


def to_vectors(df: DataFrame, nominal: Mapping[int, int] | None = None, width: int = 9) -> DataFrame:
    """Add the ML ``vector`` column; declare nominal slots if given.

    ``nominal`` maps slot position to its number of categories; those slots
    get ML attribute metadata so tree learners treat them as unordered.
    """
    out = df.withColumn(VECTOR, array_to_vector(F.col("features")))
    if nominal:
        out = out.withColumn(VECTOR, F.col(VECTOR).alias(VECTOR, metadata=_vector_metadata(nominal, width)))
    return out


def _vector_metadata(nominal: Mapping[int, int], width: int) -> dict:
    n = width
    attrs_nominal = [{"idx": i, "name": f"f{i}", "type": "nominal", "num_vals": int(k)}
                     for i, k in sorted(nominal.items())]
    attrs_numeric = [{"idx": i, "name": f"f{i}"} for i in range(n) if i not in nominal]
    attrs = {}
    if attrs_numeric:
        attrs["numeric"] = attrs_numeric
    if attrs_nominal:
        attrs["nominal"] = attrs_nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": n}}


def with_label_metadata(df: DataFrame, num_classes: int) -> DataFrame:
    """Declare the label as nominal with ``num_classes`` values.

    Learners then size their output by the full class dictionary, even when a
    small class has no training row.
    """
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes)}}
    return df.withColumn(LABEL, F.col(LABEL).alias(LABEL, metadata=meta))


def permute_labels(df: DataFrame, seed: int = 1, rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Shuffle ``labelIndex`` (and ``labelName``) among the rows of ``df``.

    Rows fall into random buckets of about ``rows_per_bucket`` rows; within a
    bucket, labels are re-dealt in a second random order. The bucket count
    grows with the row count, so no window task holds more than about
    ``rows_per_bucket`` rows, and every label stays in use exactly as often.
    Used as a no-signal control for learners.
    """
    buckets = max(1, -(-df.count() // int(rows_per_bucket)))
    keyed = df.withColumn("_b", F.least((uniform(seed, "id", "perm-bucket") * buckets).cast("long"),
                                        F.lit(buckets - 1)))
    pos = Window.partitionBy("_b").orderBy(uniform(seed, "id", "perm-row"), "id")
    lab = Window.partitionBy("_b").orderBy(uniform(seed, "id", "perm-label"), "id")
    rows = keyed.withColumn("_p", F.row_number().over(pos))
    labels = keyed.select("_b", F.row_number().over(lab).alias("_p"),
                          F.col(LABEL).alias("_li"), F.col("labelName").alias("_ln"))
    return rows.join(labels, ["_b", "_p"]).withColumn(LABEL, F.col("_li")).withColumn(
        "labelName", F.col("_ln")).drop("_b", "_p", "_li", "_ln")


def class_means(train: DataFrame) -> DataFrame:
    """One row for each class: its mean vector, and its number of rows as ``weight``.

    Multinomial naive Bayes learns from sums over classes only, so it finds the same model in these rows.
    """
    stats = Summarizer.metrics("mean", "min", "count").summary(F.col(VECTOR))
    found = train.groupBy(LABEL).agg(stats.alias("s")).select(LABEL, "s.*").collect()
    if any(r["min"].toArray().min() < 0 for r in found):
        raise ValueError("multinomial naive Bayes needs features that are not negative")
    rows = [(float(r[LABEL]), r["mean"], float(r["count"])) for r in found]
    schema = StructType([StructField(LABEL, DoubleType()), StructField(VECTOR, VectorUDT()), StructField("weight", DoubleType())])
    return train.sparkSession.createDataFrame(rows, schema).coalesce(1)


def fit(estimator, train: DataFrame) -> PipelineModel:
    """Fit an estimator, or a list of stages, as one pipeline (saveable with ML persistence).

    One-vs-rest naive Bayes reads the rows once for all its classes.
    """
    if isinstance(estimator, OneVsRest) and isinstance(estimator.getClassifier(), NaiveBayes) and (
            estimator.getFeaturesCol() == VECTOR and estimator.getClassifier().getModelType() == "multinomial"):
        return Pipeline(stages=[estimator.copy().setWeightCol("weight")]).fit(class_means(train))
    return Pipeline(stages=estimator if isinstance(estimator, list) else [estimator]).fit(train)


def likeliest_class(ovr: OneVsRestModel, rows: DataFrame) -> DataFrame:
    """Apply a one-vs-rest model, choosing the class with the highest raw score (naive Bayes: log-likelihood).

    A class without training rows has a naive Bayes model of one side only; it is
    never predicted. Ties go to the lowest class index. Everything is a column
    expression, while ``OneVsRestModel.transform`` calls Python per row and class.
    """
    out = rows
    scores = []
    for c, binary in enumerate(ovr.models):
        if isinstance(binary, NaiveBayesModel) and binary.pi.size < 2:
            continue
        m = binary.copy()
        m.setPredictionCol(f"_y{c}").setRawPredictionCol(f"_r{c}").setProbabilityCol(f"_p{c}")
        out = m.transform(out).withColumn(f"_s{c}", vector_to_array(F.col(f"_r{c}"))[1]).drop(
            f"_y{c}", f"_r{c}", f"_p{c}")
        scores.append(F.struct(F.col(f"_s{c}").alias("s"), F.lit(-c).alias("neg")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return out.withColumn("prediction", (-best["neg"]).cast("double")).drop(*[f"_s{c}" for c in range(len(ovr.models))])


def cut_tree(tree: DecisionTreeClassificationModel, depth: int) -> list[float]:
    """What ``tree`` predicts in each of its leaves, from left to right, once it is cut at ``depth``."""
    def leaves(node, level: int, above: float) -> list[float]:
        own = node.prediction() if level <= depth else above
        if node.getClass().getSimpleName() == "LeafNode":
            return [own]
        return leaves(node.leftChild(), level + 1, own) + leaves(node.rightChild(), level + 1, own)

    return leaves(tree._java_obj.rootNode(), 0, 0.0)


def transform_cut(model: PipelineModel, rows: DataFrame, depth: int) -> DataFrame:
    """Apply a fitted decision tree as if it had been grown to ``depth`` only.

    A tree grows level by level, and no level depends on how many follow. So the
    top of a deep tree is the tree that a smaller ``maxDepth`` gives.
    """
    tree = model.stages[-1].copy().setLeafCol("_leaf")
    found = F.array(*[F.lit(float(p)) for p in cut_tree(tree, depth)])
    return tree.transform(rows).withColumn("prediction", found[F.col("_leaf").cast("int")]).drop("_leaf")


def transform(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted classifier pipeline."""
    last = model.stages[-1]
    if isinstance(last, OneVsRestModel) and last.models:
        head = PipelineModel(stages=model.stages[:-1]).transform(rows) if len(model.stages) > 1 else rows
        return likeliest_class(last, head)
    return model.transform(rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(id, labelIndex, labelName, prediction) for ``rows`` (must hold ``vector``)."""
    return transform(model, rows).select("id", F.col(LABEL).cast("double").alias(LABEL), "labelName",
                                         F.col("prediction").cast("double").alias("prediction"))
