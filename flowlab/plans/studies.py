"""Jobs that train, store, load, tune and evaluate classifiers, and whole studies.

Training input is the labelled set with non-finite feature vectors left out,
split per class 80/20 by the reproducible hash split. Distinct records and the
split are each written once as compressed tables in the shared folder, so
iterative learners read only their columns instead of recomputing the scan,
de-duplication and indexing on every pass, and a lost executor does not restart the lineage.
"""

from __future__ import annotations

import copy
import datetime
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import learners as L
from flowlab.operators import ledger as ledger_ops
from flowlab.operators import logistic
from flowlab.operators import metrics as M
from flowlab.operators.features import (
    FlowFeatureAssembler,
    build_labelled_set,
    finite_features,
    fit_feature_model,
    non_negative_features,
)
from flowlab.operators.indexing import LABEL_COLUMN, indexers, model_dictionary_sizes
from flowlab.operators.split import fold_assign, stratified_split
from flowlab.operators.tuning import Tuned, best_index, cross_validate as run_cv, grid_settings, param_grid
from flowlab.operators.votes import majority_of_three
from flowlab.plans import common
from flowlab.sources.flows import DEFAULT_FEATURES, DISCRETE_FEATURES
from flowlab.sources.ingest import ingest
from flowlab.workspace import ensure_checkpoint_dir, stored

log = logging.getLogger(__name__)

METHODS = ("dt", "rf", "nb_ovr", "lr_ovr", "mlp")
PREDICTION_COLUMNS = ("id", "labelIndex", "labelName", "prediction")

# Decision tree grid searched by cross-validation: maxDepth x maxBins, gini.
TREE_GRID = (("maxDepth", (3, 5, 8)), ("maxBins", (16, 32, 64)))
# Logistic regression grid: regParam x elasticNetParam.
LOGISTIC_GRID = (("regParam", (0.0, 0.01, 0.1)), ("elasticNetParam", (0.0, 0.5)))
# Perceptron grid: maxIter x tol.
PERCEPTRON_GRID = (("maxIter", (5, 100)), ("tol", (1e-6, 1e-4)))


# ---- data preparation ---------------------------------------------------------------

class StudyData:
    """Labelled set, feature model and stratified split of one table folder.

    The caller may choose the features, which of them are discrete, what becomes
    of records with missing values (``invalid``, see ``build_labelled_set``), the
    train share, and record columns to ``carry`` along.
    """

    def __init__(self, spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED,
                 non_negative: bool = False, features: Sequence[str] = DEFAULT_FEATURES,
                 discrete: Sequence[str] = DISCRETE_FEATURES, invalid: str = "skip", train_perc: float = 0.8,
                 carry: Sequence[str] = ()):
        self.spark = spark
        self.table_dir = table_dir
        self.features = tuple(features)
        self.discrete = tuple(f for f in discrete if f in features)
        columns = dict.fromkeys(("id", LABEL_COLUMN, *self.features, *carry))
        recs = stored(common.records(spark, table_dir).select(*columns))
        self.model = fit_feature_model(recs, self.discrete)
        rows = build_labelled_set(recs, self.model, self.features, self.discrete, invalid=invalid, carry=carry).where(
            finite_features())
        if non_negative:
            rows = rows.where(non_negative_features())
        split = L.to_vectors(stratified_split(rows, seed, train_perc))
        self.num_classes = model_dictionary_sizes(self.model)[LABEL_COLUMN] + (invalid == "keep")
        self.split = stored(L.with_label_metadata(split, self.num_classes))

    def non_negative(self) -> StudyData:
        """The same data without the rows that hold a negative feature."""
        other = copy.copy(self)
        other.split = self.split.where(non_negative_features())
        return other

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("part") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("part") == "test")

    def classes_without_training_rows(self) -> list[str]:
        """Classes present in the labelled set that the train part lacks."""
        counts = self.split.groupBy("labelName").agg(
            F.sum(F.when(F.col("part") == "train", 1).otherwise(0)).alias("train_rows")).collect()
        return sorted(r["labelName"] for r in counts if r["train_rows"] == 0)

    def check_classes(self, on_missing: str = "warn") -> list[str]:
        missing = self.classes_without_training_rows()
        if missing:
            message = f"classes without training rows: {missing}"
            if on_missing == "raise":
                raise ValueError(message)
            log.warning(message)
        return missing

    def train_class_count(self) -> int:
        """Largest training class index + 1 (the class count when no index is skipped)."""
        return int(self.train.agg(F.max("labelIndex")).first()[0]) + 1


def estimator_for(method: str, data: StudyData, **params):
    if method == "dt":
        return L.decision_tree(**params)
    if method == "rf":
        return L.random_forest(**params)
    if method == "nb_ovr":
        return L.naive_bayes_ovr(**params)
    if method == "lr_ovr":
        return L.logistic_ovr(**{"parallelism": min(4, L.fits_at_once(data.train.count())), **params})
    if method == "mlp":
        return L.perceptron(len(data.features), data.train_class_count(), **params)
    if method == "mlp_scaled":
        return L.scaled_perceptron(len(data.features), data.num_classes, **params)
    if method == "nb_binned":
        return L.binned_bayes(len(data.features), [data.features.index(f) for f in data.discrete], **params)
    raise ValueError(f"unknown method {method!r}")


def fit_method(method: str, data: StudyData, train: DataFrame, **params) -> PipelineModel:
    """Fit ``method`` on ``train``; the class models of logistic regression share their passes over the rows."""
    if method == "lr_ovr" and params.keys() <= {"regParam", "elasticNetParam"}:
        return logistic.fit_one_vs_rest(train, **params)
    return L.fit(estimator_for(method, data, **params), train)


def train_method(spark: SparkSession, table_dir: str, method: str, save_as: str | None = None,
                 permute: bool = False, seed: int = common.DEFAULT_SEED,
                 options: Mapping[str, object] | None = None, **params) -> DataFrame:
    """Fit ``method`` on the train part and predict the test part; ``options`` are those of ``StudyData``.

    With ``save_as`` the feature model and the classifier are published under
    that name. ``permute`` re-deals training labels at random, a
    no-signal control.
    """
    data = StudyData(spark, table_dir, seed, non_negative=(method == "nb_ovr"), **(options or {}))
    train = L.permute_labels(data.train) if permute else data.train
    model = fit_method(method, data, train, **params)
    if save_as:
        common.save_models(spark, table_dir, save_as, features=data.model, classifier=model)
    return L.predict(model, data.test)


def train_dt(spark: SparkSession, table_dir: str) -> DataFrame:
    """Decision tree with the study defaults; model saved as ``train_dt``."""
    return train_method(spark, table_dir, "dt", save_as="train_dt")


def train_rf(spark: SparkSession, table_dir: str) -> DataFrame:
    """Random forest of 20 trees; model saved as ``train_rf``."""
    return train_method(spark, table_dir, "rf", save_as="train_rf")


def train_nb(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-vs-rest multinomial naive Bayes on non-negative rows; model saved as ``train_nb``."""
    return train_method(spark, table_dir, "nb_ovr", save_as="train_nb")


def train_lr(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-vs-rest logistic regression with the study defaults."""
    return train_method(spark, table_dir, "lr_ovr")


def train_mlp(spark: SparkSession, table_dir: str) -> DataFrame:
    """Multilayer perceptron, layers 9-5-5-k, maxIter 5."""
    return train_method(spark, table_dir, "mlp")


def train_dt_nominal(spark: SparkSession, table_dir: str, permute: bool = False,
                     seed: int = common.DEFAULT_SEED) -> DataFrame:
    """Decision tree with Proto, Dir and State declared as unordered categories; saved as ``train_dt_nominal``."""
    data = StudyData(spark, table_dir, seed)
    sizes = model_dictionary_sizes(data.model)
    nominal = {data.features.index(f): sizes[f] for f in data.discrete}
    max_bins = max(L.TREE_DEFAULTS["maxBins"], *nominal.values())
    train = L.permute_labels(data.train) if permute else data.train
    train = L.to_vectors(train.drop(L.VECTOR), nominal)
    model = L.fit(L.decision_tree(maxBins=max_bins), train)
    if not permute:
        common.save_models(spark, table_dir, "train_dt_nominal", features=data.model, classifier=model)
    return L.predict(model, L.to_vectors(data.test.drop(L.VECTOR), nominal))


# ---- stored models -----------------------------------------------------------------

def stored_models(spark: SparkSession, table_dir: str, name: str, method: str = "dt") -> tuple[PipelineModel, PipelineModel]:
    """(feature model, classifier) saved under ``name``; trained first if absent."""
    stored = common.load_models(spark, table_dir, name, "features", "classifier")
    if not stored:
        train_method(spark, table_dir, method, save_as=name)
        stored = common.load_models(spark, table_dir, name, "features", "classifier")
    return tuple(stored)


def score_with(features: PipelineModel, classifier: PipelineModel, recs: DataFrame, non_negative: bool = False) -> DataFrame:
    """Apply stored models to records: (id, labelIndex, labelName, prediction)."""
    rows = build_labelled_set(recs, features).where(finite_features())
    if non_negative:
        rows = rows.where(non_negative_features())
    return L.predict(classifier, L.to_vectors(rows))


def score_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load the stored feature model and tree and score every record (no split)."""
    features, classifier = stored_models(spark, table_dir, "train_dt")
    return score_with(features, classifier, common.records(spark, table_dir))


def model_roundtrip(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED) -> DataFrame:
    """id, before, after: predictions of fitted and of saved-then-loaded models."""
    data = StudyData(spark, table_dir, seed)
    model = L.fit(L.decision_tree(), data.train)
    before = L.predict(model, data.test).select("id", F.col("prediction").alias("before"))
    common.save_models(spark, table_dir, "roundtrip", features=data.model, classifier=model)
    features, classifier = common.load_models(spark, table_dir, "roundtrip", "features", "classifier")
    test_ids = data.test.select("id")
    recs = common.records(spark, table_dir).join(test_ids, "id", "left_semi")
    after = score_with(features, classifier, recs).select("id", F.col("prediction").alias("after"))
    return before.join(after, "id", "left").select("id", "before", "after")


def chained_model(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED) -> DataFrame:
    """Label indexer, discrete indexers, feature assembly and tree fitted as one pipeline."""
    recs = common.records(spark, table_dir).select("id", "labelName", *DEFAULT_FEATURES)
    ensure_checkpoint_dir(spark)
    split = stratified_split(recs, seed).checkpoint()
    stages = [
        StringIndexer(inputCol="labelName", outputCol="labelIndex", handleInvalid="skip",
                      stringOrderType="frequencyDesc"),
        StringIndexer(inputCols=list(DISCRETE_FEATURES), outputCols=[f"{f}Index" for f in DISCRETE_FEATURES],
                      handleInvalid="skip", stringOrderType="frequencyDesc"),
        FlowFeatureAssembler(outputCol=L.VECTOR),
        L.decision_tree(),
    ]
    model = Pipeline(stages=stages).fit(split.where(F.col("part") == "train"))
    common.save_models(spark, table_dir, "chained", pipeline=model)
    loaded, = common.load_models(spark, table_dir, "chained", "pipeline")
    return loaded.transform(split.where(F.col("part") == "test")).select(
        "id", F.col("labelIndex").cast("double").alias("labelIndex"), "labelName",
        F.col("prediction").cast("double").alias("prediction"))


# ---- tuning ------------------------------------------------------------------------

def _cv(spark: SparkSession, data: StudyData, method: str, axes, fixed=None, num_folds: int = 3,
        seed: int = common.DEFAULT_SEED):
    train = fold_assign(data.train, num_folds, seed)
    if method == "lr_ovr":
        settings = [{p.name: v for p, v in pm.items()} for pm in param_grid(LogisticRegression(), axes, fixed)]
        metrics = logistic.cross_validated(train, settings, num_folds)
        return Tuned(metrics, logistic.fit_one_vs_rest(train, **settings[best_index(metrics)])), settings
    one_vs_rest = method == "nb_ovr"
    est = estimator_for(method, data)
    grid = param_grid(est if method in ("dt", "mlp") else est.getClassifier(), axes, fixed)
    if one_vs_rest:
        inner = est.getClassifier()
        grid = [{est.classifier: inner.copy(pm)} for pm in grid]
        labels = [dict((p.name, v) for p, v in pm.items()) for pm in param_grid(inner, axes, fixed)]
    else:
        labels = [dict((p.name, v) for p, v in pm.items()) for pm in grid]
    together = L.fits_at_once(train.count())
    together = max(1, together // est.getParallelism()) if one_vs_rest else min(4, together)
    return run_cv(est, grid, train, num_folds=num_folds, parallelism=together), labels


def cross_validate(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED) -> DataFrame:
    """Three-fold CV of the decision tree grid; the best setting is refit and saved."""
    data = StudyData(spark, table_dir, seed)
    tuned, labels = _cv(spark, data, "dt", TREE_GRID, {"impurity": "gini"}, seed=seed)
    common.save_models(spark, table_dir, "cross_validate", classifier=tuned.model)
    rows = []
    b = best_index(tuned.metrics)
    for i, (values, m) in enumerate(zip(labels, tuned.metrics)):
        rows.append((int(values["maxDepth"]), int(values["maxBins"]), str(values["impurity"]), float(m), i == b))
    return spark.createDataFrame(rows, "maxDepth int, maxBins int, impurity string, avg_metric double, best boolean")


def _tune(spark: SparkSession, table_dir: str, method: str, axes, fixed, describe, seed: int) -> DataFrame:
    data = StudyData(spark, table_dir, seed)
    tuned, labels = _cv(spark, data, method, axes, fixed, seed=seed)
    b = best_index(tuned.metrics)
    pred = L.predict(tuned.model, data.test)
    acc = M.evaluate_label(pred, "bot", keys=()).select("accuracy").collect()
    test_acc = pred.select(F.avg(F.when(F.col("labelIndex") == F.col("prediction"), 1.0).otherwise(0.0))).first()[0]
    row = (method, describe(labels[b]), float(tuned.metrics[b]), float(test_acc),
           float(acc[0][0]) if acc and acc[0][0] is not None else None)
    return spark.createDataFrame([row], "method string, best string, cv_accuracy double, test_accuracy double, "
                                        "bot_accuracy double")


def _fmt(v) -> str:
    return repr(v) if isinstance(v, float) else str(v)


def tune_dt(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED) -> DataFrame:
    """Tuned decision tree: chosen setting, CV, test and bot accuracy."""
    return _tune(spark, table_dir, "dt", TREE_GRID, {"impurity": "gini"},
                 lambda v: f"maxBins={v['maxBins']},maxDepth={v['maxDepth']}", seed)


def tune_lr(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED) -> DataFrame:
    """Tuned one-vs-rest logistic regression."""
    return _tune(spark, table_dir, "lr_ovr", LOGISTIC_GRID, None,
                 lambda v: f"elasticNetParam={_fmt(v['elasticNetParam'])},regParam={_fmt(v['regParam'])}", seed)


def tune_mlp(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED) -> DataFrame:
    """Tuned multilayer perceptron."""
    return _tune(spark, table_dir, "mlp", PERCEPTRON_GRID, {"blockSize": 128},
                 lambda v: f"maxIter={v['maxIter']},tol={_fmt(v['tol'])}", seed)


def tuning_grids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every setting of every tuning run's grid, and how many runs tried it; written as a table."""
    settings_path = common.workspace(spark, table_dir, "grids", "settings")
    grid_settings(common.tables(spark, table_dir).tuning_steps).write.mode("overwrite").parquet(settings_path)
    settings = spark.read.parquet(settings_path)
    runs = settings.groupBy("method", "setting").agg(F.count(F.lit(1)).alias("runs"))
    path = common.workspace(spark, table_dir, "grids", "compared")
    settings.join(runs, ["method", "setting"]).select("tuning_id", "method", "setting", "runs").write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- whole studies -----------------------------------------------------------------

def study_ledger(spark: SparkSession, table_dir: str) -> ledger_ops.LedgerTable:
    table = ledger_ops.LedgerTable(spark, common.workspace(spark, table_dir, "ledgers", "studies"))
    table.put_runs(common.tables(spark, table_dir).run_metrics)
    return table


def label_names(features: PipelineModel) -> list[str]:
    """Class names of a fitted feature model, by index."""
    return _dictionaries(features)[LABEL_COLUMN]


def label_table(spark: SparkSession, features: PipelineModel) -> DataFrame:
    """(labelIndex, labelName) of a fitted feature model."""
    return spark.createDataFrame([(float(k), name) for k, name in enumerate(label_names(features))],
                                 "labelIndex double, labelName string")


def _dictionaries(features: PipelineModel) -> dict[str, list[str]]:
    return {stage.getInputCol(): list(stage.labels) for stage in indexers(features)}


def new_run_id(method: str) -> str:
    return f"{method}-{uuid.uuid4().hex[:12]}"


def record_run(spark: SparkSession, table_dir: str, pred: DataFrame, method: str, run_id: str,
               label_names: DataFrame) -> DataFrame:
    """Metrics of written predictions, appended to the study ledger; returns them."""
    started = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None, microsecond=0)
    long = M.metrics_long(M.confusion(pred.withColumn("run_id", F.lit(run_id))), label_names)
    rows = long.select("run_id", F.lit(started).cast("timestamp_ntz").alias("started_at"),
                       F.lit(method).alias("method"), "scope", "label", "metric", "value")
    ledger = study_ledger(spark, table_dir)
    ledger.put_runs(rows)
    return ledger.read().where(F.col("run_id") == run_id).select(
        "run_id", "method", "scope", "label", "metric", "value")


def validated_data(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED) -> StudyData:
    """Set failing fields of raw flows aside, then label and split the records."""
    failures = ingest(common.tables(spark, table_dir).netflows)[1]
    failures.write.mode("overwrite").parquet(common.workspace(spark, table_dir, "flows_quarantine"))
    return StudyData(spark, table_dir, seed)


def run_study(spark: SparkSession, table_dir: str, method: str, seed: int = common.DEFAULT_SEED,
              learner: str | None = None, data: StudyData | None = None) -> DataFrame:
    """Raw flows to a ledger entry: validate, label, split, fit, predict, evaluate, record.

    ``learner`` trains the model if it isn't the one that the run's ``method`` names.
    Studies of the same flows can share their ``validated_data``.
    """
    data = data or validated_data(spark, table_dir, seed)
    if method == "nb_ovr":
        data = data.non_negative()
    data.check_classes()
    model = L.fit(estimator_for(learner or method, data), data.train)
    common.save_models(spark, table_dir, f"study_{method}", features=data.model, classifier=model)
    run_id = new_run_id(method)
    pred_path = common.workspace(spark, table_dir, "predictions", run_id)
    L.predict(model, data.test).write.parquet(pred_path)
    return record_run(spark, table_dir, spark.read.parquet(pred_path), method, run_id, label_table(spark, data.model))


def study_dt(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole study with a decision tree."""
    return run_study(spark, table_dir, "dt")


def study_rf(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole study with a random forest."""
    return run_study(spark, table_dir, "rf")


def study_nb(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole study with one-vs-rest naive Bayes."""
    return run_study(spark, table_dir, "nb_ovr")


def study_mlp(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole study with a perceptron whose features are brought to a common scale."""
    return run_study(spark, table_dir, "mlp", learner="mlp_scaled")


def study_nb_binned(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole study with naive Bayes over value ranges."""
    return run_study(spark, table_dir, "nb_binned")


def study_ensemble(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score every record with the three stored study models, vote, evaluate, record.

    One feature model serves all three classifiers, which then score the same
    rows in turn. Studies that aren't stored yet are run first, on flows validated
    and labelled once for all of them; one fitted with other dictionaries numbers the classes differently, which is an error. Only records that all three
    accept are voted on: naive Bayes takes no negative values.
    """
    models, data = {}, None
    for method in ("dt", "rf", "nb_ovr"):
        stored = lambda: common.load_models(spark, table_dir, f"study_{method}", "features", "classifier")
        if not (found := stored()):
            data = data or validated_data(spark, table_dir)
            run_study(spark, table_dir, method, data=data)
            found = stored()
        models[method] = found
    features = models["dt"][0]
    other = [m for m, (own, _) in models.items() if _dictionaries(own) != _dictionaries(features)]
    if other:
        raise ValueError(f"studies {other} were fitted on other data than study dt: run them again")
    rows = build_labelled_set(common.records(spark, table_dir), features)
    rows = L.to_vectors(rows.where(finite_features() & non_negative_features()))
    for method, (_, classifier) in models.items():
        scored = L.transform(classifier, rows)
        rows = scored.select("id", "labelIndex", "labelName", L.VECTOR, *[c for c in rows.columns if c[:2] == "p_"],
                             F.col("prediction").cast("double").alias(f"p_{method}"))
    voted = rows.select(majority_of_three("p_dt", "p_rf", "p_nb_ovr").alias("prediction"), "id", "labelIndex", "labelName")
    run_id = new_run_id("referee")
    path = common.workspace(spark, table_dir, "predictions", run_id)
    voted.write.mode("overwrite").parquet(path)
    return record_run(spark, table_dir, spark.read.parquet(path), "referee", run_id, label_table(spark, features))
