"""Every job with an exact answer, compared with its reference SQL on sf0.01."""

import os

import pytest

from flowlab.plans import comparisons, drift, labelling, records, scoring
from flowlab.streaming.flows import LABEL_COUNTS_SQL
from tests.compare import assert_same_rows, bag

CASES = [
    (records.scan_flows, records.SCAN_FLOWS_SQL),
    (records.preview_flows, records.PREVIEW_SQL),
    (records.select_study_features, records.SELECT_FEATURES_SQL),
    (records.check_unique_id, records.CHECK_UNIQUE_ID_SQL),
    (records.id_fanout, records.ID_FANOUT_SQL),
    (records.to_numeric, records.TO_NUMERIC_SQL),
    (records.validate_flows, records.VALIDATE_FLOWS_SQL),
    (records.ingest_flows, records.INGEST_FLOWS_SQL),
    (records.class_balance_by_capture, records.CLASS_BALANCE_BY_CAPTURE_SQL),
    (records.infected_host_check, records.INFECTED_HOST_CHECK_SQL),
    (records.host_activity, records.HOST_ACTIVITY_SQL),
    (labelling.label_collapse, labelling.LABEL_COLLAPSE_SQL),
    (labelling.label_collapse_patterns, labelling.LABEL_COLLAPSE_PATTERNS_SQL),
    (labelling.label_passthrough, labelling.LABEL_PASSTHROUGH_SQL),
    (labelling.label_dictionary, labelling.LABEL_DICTIONARY_SQL),
    (labelling.index_label, labelling.INDEX_LABEL_SQL),
    (labelling.index_discrete, labelling.INDEX_DISCRETE_SQL),
    (labelling.string_index, labelling.STRING_INDEX_SQL),
    (labelling.invalid_skip, labelling.INVALID_SKIP_SQL),
    (labelling.invalid_keep, labelling.INVALID_KEEP_SQL),
    (labelling.labelled_set, labelling.LABELLED_SET_SQL),
    (labelling.assemble_sparse_vectors, labelling.ASSEMBLE_SPARSE_SQL),
    (labelling.features_from_saved, labelling.FEATURES_FROM_SAVED_SQL),
    (labelling.vector_index_slots, labelling.VECTOR_INDEX_SQL),
    (labelling.labelled_set_options, labelling.LABELLED_SET_OPTIONS_SQL),
    (labelling.nb_parameters, labelling.NB_PARAMETERS_SQL),
    (scoring.votes, scoring.VOTES_LONG_SQL),
    (scoring.referee_join, scoring.REFEREE_JOIN_SQL),
    (scoring.referee_vote, scoring.REFEREE_VOTE_SQL),
    (scoring.referee_vote_n, scoring.REFEREE_VOTE_N_SQL),
    (comparisons.compare_methods_paired, comparisons.COMPARE_METHODS_PAIRED_SQL),
    (comparisons.host_detection, comparisons.HOST_DETECTION_SQL),
    (comparisons.detection_delay, comparisons.DETECTION_DELAY_SQL),
    (drift.feature_drift, drift.FEATURE_DRIFT_SQL),
    (scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    (scoring.metrics_by_label, scoring.METRICS_BY_LABEL_SQL),
    (scoring.metrics_general, scoring.METRICS_GENERAL_SQL),
    (scoring.metrics_long, scoring.METRICS_LONG_SQL),
    (scoring.evaluator_metric, scoring.EVALUATOR_METRIC_SQL),
    (scoring.evaluate_label, scoring.EVALUATE_LABEL_SQL),
    (scoring.prediction_count, scoring.PREDICTION_COUNT_SQL),
    (scoring.metrics_by_capture, scoring.METRICS_BY_CAPTURE_SQL),
    (scoring.ledger_clean, scoring.LEDGER_CLEAN_SQL),
    (scoring.compare_runs, scoring.COMPARE_RUNS_SQL),
    (scoring.ledger_upsert, scoring.LEDGER_UPSERT_SQL),
    (scoring.run_metrics_from_scores, scoring.RUN_METRICS_FROM_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, mid_dir, job, sql):
    assert assert_same_rows(job(spark, mid_dir), mid_dir, sql) > 0


def test_ledger_jobs_are_idempotent(spark, mid_dir):
    a = bag(scoring.run_metrics_from_scores(spark, mid_dir))
    b = bag(scoring.run_metrics_from_scores(spark, mid_dir))
    assert a == b


def test_strict_label_index_fails_on_null(spark, mid_dir):
    with pytest.raises(Exception, match="labelName"):
        labelling.index_label_strict(spark, mid_dir).collect()


def test_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    for job, sql in [(labelling.labelled_set, labelling.LABELLED_SET_SQL),
                     (scoring.metrics_long, scoring.METRICS_LONG_SQL),
                     (records.check_unique_id, records.CHECK_UNIQUE_ID_SQL),
                     (labelling.labelled_set_options, labelling.LABELLED_SET_OPTIONS_SQL),
                     (comparisons.host_detection, comparisons.HOST_DETECTION_SQL),
                     (comparisons.detection_delay, comparisons.DETECTION_DELAY_SQL),
                     (drift.feature_drift, drift.FEATURE_DRIFT_SQL),
                     (records.host_activity, records.HOST_ACTIVITY_SQL)]:
        assert_same_rows(job(spark, odd), odd, sql)


def test_counts_sql_matches_class_balance(spark, mid_dir):
    df = records.class_balance_by_capture(spark, mid_dir).select("capture_id", "labelName", "n")
    assert_same_rows(df, mid_dir, LABEL_COUNTS_SQL)
