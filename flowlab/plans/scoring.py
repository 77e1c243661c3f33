"""Jobs over stored predictions and the results ledger: votes, metrics, ledger upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import ledger as ledger_ops
from flowlab.operators import metrics as M
from flowlab.operators.joins import broadcast_if_small
from flowlab.operators.votes import majority_vote, referee_join as line_up, referee_vote as vote_three, votes_long
from flowlab.plans import common
from flowlab.plans.labelling import _SQL_LABEL, _sql_dict
from flowlab.workspace import ensure_checkpoint_dir

# ---- reference SQL (DuckDB dialect) -------------------------------------------------

_SQL_TRUTH = f"""
r AS (SELECT DISTINCT flow_id AS id, {_SQL_LABEL} AS labelName FROM netflows),
{_sql_dict('labelName', 'dl')},
t AS (SELECT r.id, r.labelName, dl.idx AS labelIndex FROM r JOIN dl ON r.labelName = dl.v)"""

_SQL_SCORED = f"""{_SQL_TRUTH},
s AS (SELECT DISTINCT run_id, method, flow_id, prediction FROM flow_scores),
ss AS (SELECT s.run_id, s.method, s.flow_id, s.prediction, t.labelIndex, t.labelName FROM s JOIN t ON s.flow_id = t.id)"""


def _sql_metrics(keys: str, source: str = "ss") -> str:
    """CTEs cm (confusion), pl (per label) and g (general) grouped by ``keys``."""
    return f"""
cm AS (SELECT {keys}, labelIndex, prediction, count(*) AS n FROM {source} GROUP BY {keys}, labelIndex, prediction),
pa AS (SELECT {keys}, labelIndex, sum(n) AS actual, sum(CASE WHEN labelIndex = prediction THEN n ELSE 0 END) AS tp
       FROM cm GROUP BY {keys}, labelIndex),
pp AS (SELECT {keys}, prediction AS labelIndex, sum(n) AS predicted FROM cm GROUP BY {keys}, prediction),
pt AS (SELECT {keys}, sum(n) AS big_n, sum(CASE WHEN labelIndex = prediction THEN n ELSE 0 END) AS correct
       FROM cm GROUP BY {keys}),
p0 AS (SELECT pa.*, coalesce(pp.predicted, 0) AS predicted, pt.big_n, pt.correct
       FROM pa LEFT JOIN pp USING ({keys}, labelIndex) JOIN pt USING ({keys})),
p1 AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp::DOUBLE / predicted END AS precision,
              tp::DOUBLE / actual AS recall,
              CASE WHEN big_n = actual THEN 'nan'::DOUBLE ELSE (predicted - tp)::DOUBLE / (big_n - actual) END
                AS false_positive FROM p0),
pl AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
              recall AS true_positive FROM p1),
g AS (SELECT {keys}, CAST(any_value(big_n) AS BIGINT) AS n, any_value(correct)::DOUBLE / any_value(big_n) AS accuracy,
             sum(actual::DOUBLE / big_n * f1) AS f1, sum(actual::DOUBLE / big_n * false_positive) AS w_false_positive,
             sum(actual::DOUBLE / big_n * true_positive) AS w_true_positive,
             sum(actual::DOUBLE / big_n * precision) AS w_precision, sum(actual::DOUBLE / big_n * recall) AS w_recall
      FROM pl GROUP BY {keys})"""


def _sql_long(keys: str) -> str:
    return f"""
lg AS (SELECT {keys}, 'label' AS scope, dl.v AS label, m.metric, m.value FROM pl JOIN dl ON pl.labelIndex = dl.idx,
         (SELECT unnest([{{'metric': 'Precision', 'value': pl.precision}}, {{'metric': 'Recall', 'value': pl.recall}},
                         {{'metric': 'F1', 'value': pl.f1}}, {{'metric': 'FalsePositive', 'value': pl.false_positive}},
                         {{'metric': 'TruePositive', 'value': pl.true_positive}}], recursive := true)) m
       UNION ALL
       SELECT {keys}, 'general', 'general', m.metric, m.value FROM g,
         (SELECT unnest([{{'metric': 'Accuracy', 'value': g.accuracy}}, {{'metric': 'F1', 'value': g.f1}},
                         {{'metric': 'wFalsePositive', 'value': g.w_false_positive}},
                         {{'metric': 'wTruePositive', 'value': g.w_true_positive}},
                         {{'metric': 'wPrecision', 'value': g.w_precision}},
                         {{'metric': 'wRecall', 'value': g.w_recall}}], recursive := true)) m)"""


VOTES_LONG_SQL = """
SELECT id, method, prediction, run_id FROM (
  SELECT flow_id AS id, method, prediction, run_id,
         row_number() OVER (PARTITION BY flow_id, method ORDER BY scored_at DESC, run_id DESC) AS rn
  FROM flow_scores) WHERE rn = 1
"""

REFEREE_JOIN_SQL = f"""
WITH v AS ({VOTES_LONG_SQL})
SELECT a.id, a.prediction AS p_dt, b.prediction AS p_rf, c.prediction AS p_nb,
       a.prediction = b.prediction AND a.prediction = c.prediction AS agree
FROM v a JOIN v b ON a.id = b.id AND b.method = 'rf' JOIN v c ON a.id = c.id AND c.method = 'nb_ovr'
WHERE a.method = 'dt'
"""

REFEREE_VOTE_SQL = f"""
WITH j AS ({REFEREE_JOIN_SQL}), {_SQL_TRUTH}
SELECT CASE WHEN p_dt = p_rf OR p_dt = p_nb THEN p_dt WHEN p_rf = p_nb THEN p_rf ELSE least(p_dt, p_rf, p_nb) END
         AS prediction, j.id, t.labelIndex, t.labelName
FROM j LEFT JOIN t ON j.id = t.id
"""

REFEREE_VOTE_N_SQL = f"""
WITH v AS ({VOTES_LONG_SQL}),
c AS (SELECT id, prediction, count(*) AS votes FROM v GROUP BY id, prediction),
r AS (SELECT id, prediction, votes, sum(votes) OVER (PARTITION BY id) AS voters,
             row_number() OVER (PARTITION BY id ORDER BY votes DESC, prediction ASC) AS rn FROM c)
SELECT id, prediction, votes, CAST(voters AS BIGINT) AS voters FROM r WHERE rn = 1
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SQL_SCORED}
SELECT run_id, labelIndex, prediction, count(*) AS n FROM ss GROUP BY run_id, labelIndex, prediction
"""

METRICS_BY_LABEL_SQL = f"""
WITH {_SQL_SCORED}, {_sql_metrics('run_id')}
SELECT pl.run_id, pl.labelIndex, dl.v AS labelName, precision, recall, f1, false_positive, true_positive
FROM pl JOIN dl ON pl.labelIndex = dl.idx
"""

METRICS_GENERAL_SQL = f"""
WITH {_SQL_SCORED}, {_sql_metrics('run_id')}
SELECT run_id, n, accuracy, f1, w_false_positive, w_true_positive, w_precision, w_recall FROM g
"""

METRICS_LONG_SQL = f"""
WITH {_SQL_SCORED}, {_sql_metrics('run_id')}, {_sql_long('run_id')},
rm AS (SELECT DISTINCT run_id, method FROM flow_scores)
SELECT lg.run_id, rm.method, scope, label, metric, value FROM lg JOIN rm USING (run_id)
"""

EVALUATOR_METRIC_SQL = f"""
WITH {_SQL_SCORED}, {_sql_metrics('run_id')}
SELECT run_id, 'accuracy' AS metricName, accuracy AS value FROM g
UNION ALL SELECT run_id, 'f1', f1 FROM g
UNION ALL SELECT run_id, 'weightedPrecision', w_precision FROM g
UNION ALL SELECT run_id, 'weightedRecall', w_recall FROM g
"""

EVALUATE_LABEL_SQL = f"""
WITH {_SQL_SCORED}
SELECT run_id, 'bot' AS label, count(*) AS n, avg(CASE WHEN labelIndex = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ss WHERE labelName = 'bot' GROUP BY run_id
"""

PREDICTION_COUNT_SQL = """
SELECT run_id, any_value(method) AS method, count(*) AS rows, count(DISTINCT flow_id) AS flows
FROM flow_scores GROUP BY run_id
"""

METRICS_BY_CAPTURE_SQL = f"""
WITH {_SQL_SCORED},
cap AS (SELECT DISTINCT flow_id, capture_id FROM netflows),
sc AS (SELECT ss.*, cap.capture_id FROM ss JOIN cap USING (flow_id)),
{_sql_metrics('run_id, capture_id', 'sc')}, {_sql_long('run_id, capture_id')}
SELECT lg.run_id, lg.capture_id, k.capture_name, scope, label, metric, value
FROM lg LEFT JOIN captures k ON k.capture_id = lg.capture_id
"""

LEDGER_CLEAN_SQL = """
SELECT run_id, max(started_at) AS started_at, max(method) AS method, scope, label, metric, max(value) AS value
FROM run_metrics GROUP BY run_id, scope, label, metric
"""

COMPARE_RUNS_SQL = f"""
WITH c AS ({LEDGER_CLEAN_SQL}),
l AS (SELECT method, run_id FROM (SELECT method, run_id,
        row_number() OVER (PARTITION BY method ORDER BY started_at DESC, run_id DESC) AS rn
        FROM (SELECT DISTINCT method, run_id, started_at FROM c)) WHERE rn = 1),
p AS (SELECT c.* FROM c JOIN l USING (method, run_id))
SELECT scope, label, metric,
       max(value) FILTER (WHERE method = 'dt') AS dt, max(value) FILTER (WHERE method = 'rf') AS rf,
       max(value) FILTER (WHERE method = 'nb_ovr') AS nb_ovr, max(value) FILTER (WHERE method = 'lr_ovr') AS lr_ovr,
       max(value) FILTER (WHERE method = 'mlp') AS mlp, max(value) FILTER (WHERE method = 'referee') AS referee
FROM p GROUP BY scope, label, metric
"""

LEDGER_UPSERT_SQL = """
WITH first_run AS (SELECT run_id FROM run_metrics ORDER BY started_at, run_id LIMIT 1),
u AS (SELECT DISTINCT run_id, started_at, method, scope, label, metric, 0.5 AS value
      FROM run_metrics WHERE run_id = (SELECT run_id FROM first_run)
      UNION ALL
      SELECT run_id, started_at, method, 'general', 'general', 'Support', 1.0
      FROM (SELECT DISTINCT run_id, started_at, method FROM run_metrics WHERE run_id = (SELECT run_id FROM first_run)))
SELECT * FROM run_metrics m WHERE NOT EXISTS (
  SELECT 1 FROM u WHERE u.run_id = m.run_id AND u.scope = m.scope AND u.label = m.label AND u.metric = m.metric)
UNION ALL SELECT * FROM u
"""

RUN_METRICS_FROM_SCORES_SQL = f"""
WITH {_SQL_SCORED}, {_sql_metrics('run_id')}, {_sql_long('run_id')},
rm AS (SELECT run_id, any_value(method) AS method, min(scored_at) AS started_at FROM flow_scores GROUP BY run_id),
u AS (SELECT lg.run_id, rm.started_at, rm.method, scope, label, metric, value FROM lg JOIN rm USING (run_id))
SELECT * FROM run_metrics m WHERE NOT EXISTS (
  SELECT 1 FROM u WHERE u.run_id = m.run_id AND u.scope = m.scope AND u.label = m.label AND u.metric = m.metric)
UNION ALL SELECT * FROM u
"""

# ---- jobs ---------------------------------------------------------------------------


def votes(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, method, prediction, run_id: every method's latest vote per flow."""
    return votes_long(common.tables(spark, table_dir).flow_scores)


def referee_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flows voted on by dt, rf and nb_ovr, with the three votes side by side."""
    return line_up(votes(spark, table_dir))


def referee_vote(spark: SparkSession, table_dir: str, tie: str = "lowest") -> DataFrame:
    """Majority of the three votes per flow, with the flow's truth."""
    return vote_three(referee_join(spark, table_dir), common.truth(spark, table_dir), tie)


def referee_vote_n(spark: SparkSession, table_dir: str) -> DataFrame:
    """Majority over every method's vote per flow (ties to the lowest value)."""
    return majority_vote(votes(spark, table_dir))


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """run_id, labelIndex, prediction, n over every stored run."""
    return M.confusion(common.scored_set(spark, table_dir))


def _named_confusion(spark: SparkSession, table_dir: str, keys=("run_id",)) -> DataFrame:
    return M.confusion(common.scored_set(spark, table_dir), keys, named=True)


def metrics_by_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and rates for every stored run."""
    return M.per_label(_named_confusion(spark, table_dir)).select(
        "run_id", "labelIndex", "labelName", "precision", "recall", "f1", "false_positive", "true_positive")


def metrics_general(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accuracy and class-weighted metrics for every stored run."""
    return M.general(confusion_matrix(spark, table_dir))


def _run_methods(spark: SparkSession, table_dir: str) -> DataFrame:
    return common.tables(spark, table_dir).flow_scores.groupBy("run_id").agg(
        F.max("method").alias("method"), F.min("scored_at").alias("started_at"))


def metrics_long(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-class and whole-run metrics of every stored run in ledger long form."""
    long = M.metrics_long(_named_confusion(spark, table_dir))
    return long.join(_run_methods(spark, table_dir), "run_id").select(
        "run_id", "method", "scope", "label", "metric", "value")


def evaluator_metric(spark: SparkSession, table_dir: str) -> DataFrame:
    """run_id, metricName, value for accuracy, f1, weightedPrecision, weightedRecall."""
    return M.evaluator_values(confusion_matrix(spark, table_dir))


def evaluate_label(spark: SparkSession, table_dir: str, label: str = "bot") -> DataFrame:
    """Accuracy of every stored run on the flows of one true class."""
    return M.evaluate_label(common.scored_set(spark, table_dir), label)


def prediction_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and distinct flows each stored run wrote."""
    return common.tables(spark, table_dir).flow_scores.groupBy("run_id").agg(
        F.max("method").alias("method"), F.count(F.lit(1)).alias("rows"), F.countDistinct("flow_id").alias("flows"))


def metrics_by_capture(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-class and whole-run metrics of every (run, capture)."""
    keys = ("run_id", "capture_id")
    long = M.metrics_long(_named_confusion(spark, table_dir, keys), keys=keys)
    captures = broadcast_if_small(common.tables(spark, table_dir).captures.select("capture_id", "capture_name"))
    return long.join(captures, "capture_id", "left").select(
        "run_id", "capture_id", "capture_name", "scope", "label", "metric", "value")


def ledger_clean(spark: SparkSession, table_dir: str) -> DataFrame:
    """One value per run, scope, class and metric of the results ledger."""
    return ledger_ops.clean(common.tables(spark, table_dir).run_metrics)


def compare_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latest results of each method side by side per class and metric."""
    return ledger_ops.compare_latest(common.tables(spark, table_dir).run_metrics)


def _merged_ledger(spark: SparkSession, table_dir: str, name: str, update: DataFrame) -> DataFrame:
    """The current results ledger merged with ``update``, written as a table of its own."""
    table = ledger_ops.LedgerTable(spark, common.workspace(spark, table_dir, "ledgers", name))
    table.rebuild(ledger_ops.merge(common.tables(spark, table_dir).run_metrics, update))
    return table.read()


def ledger_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge a fresh set of metrics for the earliest run into the ledger; return the ledger."""
    ledger = common.tables(spark, table_dir).run_metrics
    first = ledger.agg(F.min(F.struct("started_at", "run_id")).alias("f")).select("f.run_id")
    runs = ledger.join(first, "run_id")
    update = runs.select(*ledger_ops.LEDGER_COLUMNS).withColumn("value", F.lit(0.5)).dropDuplicates(
        list(ledger_ops.METRIC_KEY)).unionByName(
        runs.select("run_id", "started_at", "method").distinct().select(
            "run_id", "started_at", "method", F.lit("general").alias("scope"), F.lit("general").alias("label"),
            F.lit("Support").alias("metric"), F.lit(1.0).alias("value")))
    return _merged_ledger(spark, table_dir, "upsert", update)


def run_metrics_from_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recompute every stored run's metrics and put them in the ledger; return the ledger."""
    long = M.metrics_long(_named_confusion(spark, table_dir))
    new_rows = long.join(_run_methods(spark, table_dir), "run_id").select(*ledger_ops.LEDGER_COLUMNS)
    ensure_checkpoint_dir(spark)
    return _merged_ledger(spark, table_dir, "from_scores", new_rows.checkpoint())
