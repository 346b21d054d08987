"""Every report with a SQL statement of its result, compared with DuckDB."""

import os

import pytest

from botsight.plans import feature_reports as FR
from botsight.plans import feature_sql as FQ
from botsight.plans import incremental as I
from botsight.plans import log_reports as LR
from botsight.plans import log_sql as LQ
from botsight.plans import model_reports as MR
from botsight.plans import model_sql as MQ
from botsight.plans import score_reports as SR
from botsight.plans import score_sql as SQ
from oracle import assert_matches_sql

CASES = [
    (LR.parse_action_log, LQ.PARSED_EVENTS_SQL),
    (LR.quarantine_bad_lines, LQ.QUARANTINED_LINES_SQL),
    (LR.load_op_dictionary, LQ.OP_DICTIONARY_SQL),
    (LR.dictionary_conflicts, LQ.DICTIONARY_CONFLICTS_SQL),
    (LR.flagged_pairs, LQ.FLAGGED_PAIRS_SQL),
    (LR.flagged_by_day, LQ.FLAGGED_BY_DAY_SQL),
    (LR.flagged_coverage, LQ.FLAGGED_COVERAGE_SQL),
    (LR.whitespace_mismatched_flags, LQ.WHITESPACE_MISMATCHED_FLAGS_SQL),
    (LR.flagged_unknown_actors, LQ.FLAGGED_UNKNOWN_ACTORS_SQL),
    (LR.unflagged_days_check, LQ.UNFLAGGED_DAYS_SQL),
    (LR.actor_days, LQ.ACTOR_DAYS_SQL),
    (LR.session_counts, LQ.SESSION_COUNTS_SQL),
    (LR.session_gaps, LQ.SESSION_GAPS_SQL),
    (LR.play_sessions, LQ.PLAY_SESSIONS_SQL),
    (LR.balanced_days, LQ.BALANCED_DAYS_SQL),
    (LR.unbalanced_days, LQ.UNBALANCED_DAYS_SQL),
    (LR.online_hours, LQ.ONLINE_HOURS_SQL),
    (LR.positive_days, LQ.POSITIVE_DAYS_SQL),
    (LR.nonpositive_duration_days, LQ.NONPOSITIVE_DURATION_DAYS_SQL),
    (LR.longest_online, LQ.LONGEST_ONLINE_SQL),
    (LR.audit_exports, LQ.AUDIT_EXPORT_SIZES_SQL),
    (LR.events_by_day_store, LQ.DAY_EVENT_COUNTS_SQL),
    (LR.irregular_actor_ids, LQ.IRREGULAR_ACTOR_IDS_SQL),
    (LR.duplicate_lines, LQ.DUPLICATE_LINES_SQL),
    (LR.parse_quality_by_source, LQ.PARSE_QUALITY_BY_SOURCE_SQL),
    (LR.unknown_op_codes, LQ.UNKNOWN_OP_CODES_SQL),
    (LR.late_arrivals, LQ.LATE_ARRIVALS_SQL),
    (LR.hourly_activity, LQ.HOURLY_ACTIVITY_SQL),
    (LR.busiest_actors, LQ.BUSIEST_ACTORS_SQL),
    (LR.daily_funnel, FQ.DAILY_FUNNEL_SQL),
    (LR.actor_activity_summary, FQ.ACTOR_ACTIVITY_SUMMARY_SQL),
    (FR.action_counts, FQ.ACTION_COUNTS_SQL),
    (FR.action_rates, FQ.ACTION_RATES_SQL),
    (FR.label_actor_days, FQ.LABELLED_ACTOR_DAYS_SQL),
    (FR.build_labelled_features, FQ.LABELLED_FEATURES_SQL),
    (FR.libsvm_export, FQ.LIBSVM_ROWS_SQL),
    (FR.normalize_features, FQ.NORMALIZED_FEATURES_SQL),
    (FR.split_examples, FQ.SPLIT_EXAMPLES_SQL),
    (FR.class_balance, FQ.CLASS_BALANCE_SQL),
    (FR.split_leakage, FQ.SPLIT_LEAKAGE_SQL),
    (FR.feature_consistency_check, FQ.FEATURE_CONSISTENCY_SQL),
    (FR.op_usage, FQ.OP_USAGE_SQL),
    (FR.flagged_rate_profile, FQ.FLAGGED_RATE_PROFILE_SQL),
    (FR.top_actors_per_op, FQ.TOP_ACTORS_PER_OP_SQL),
    (FR.actor_rate_zscores, FQ.ACTOR_RATE_ZSCORES_SQL),
    (FR.reload_saved_features, FQ.RELOADED_SAVED_FEATURES_SQL),
    (FR.normalize_saved_features, FQ.NORMALIZED_SAVED_FEATURES_SQL),
    (FR.saved_feature_profile, FQ.SAVED_FEATURE_PROFILE_SQL),
    (FR.saved_feature_quarantine, FQ.QUARANTINED_SAVED_FEATURES_SQL),
    (SR.threshold_curve, SQ.THRESHOLD_CURVE_SQL),
    (SR.score_metrics, SQ.SCORE_AREAS_SQL),
    (SR.flagged_score_metrics, SQ.FLAGGED_SCORE_AREAS_SQL),
    (SR.threshold_at_recall, SQ.THRESHOLD_AT_RECALL_SQL),
    (SR.prediction_metrics, SQ.PREDICTION_METRICS_SQL),
    (SR.flagged_prediction_metrics, SQ.FLAGGED_PREDICTION_METRICS_SQL),
    (SR.confusion_counts, SQ.CONFUSION_COUNTS_SQL),
    (SR.svm_threshold_predictions, SQ.SVM_THRESHOLD_PREDICTIONS_SQL),
    (SR.metric_report_sink, SQ.METRIC_REPORT_SQL),
    (SR.run_over_run_metrics, SQ.RUN_OVER_RUN_SQL),
    (SR.model_agreement, SQ.MODEL_AGREEMENT_SQL),
    (SR.best_model_per_run, SQ.BEST_MODEL_PER_RUN_SQL),
    (I.duplicate_impact, FQ.DUPLICATE_IMPACT_SQL),
    (I.late_data_restatement, FQ.LATE_DATA_RESTATEMENT_SQL),
    (MR.bayes_parameters, MQ.BAYES_PARAMETERS_SQL),
    (MR.bayes_predictions, MQ.BAYES_PREDICTIONS_SQL),
]

# The copy with nulls, repeated rows and repeated keys, for the parsing core.
ODD_CASES = [c for c in CASES if c[0] in (
    LR.parse_action_log, LR.quarantine_bad_lines, LR.load_op_dictionary, LR.flagged_pairs,
    LR.actor_days, LR.online_hours, LR.duplicate_lines, LR.whitespace_mismatched_flags,
    FR.build_labelled_features, FR.split_examples, FR.reload_saved_features, FR.saved_feature_quarantine,
    SR.threshold_curve, SR.score_metrics, SR.prediction_metrics)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_matches_sql(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, fn, sql):
    odd = os.path.join(data_root, "odd")
    assert_matches_sql(fn(spark, odd), sql, odd)


def test_daily_upsert_ends_equal_to_full_build(spark, data_root, scratch_dir):
    small = os.path.join(data_root, "sf0.001")
    assert_matches_sql(I.daily_feature_upsert(spark, small, scratch_dir), FQ.LABELLED_FEATURES_SQL, small)
