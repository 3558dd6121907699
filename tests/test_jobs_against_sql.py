"""Every job that has a DuckDB statement of its result, run on the small and the odd tables."""

import pytest

from lendwise.jobs import batch, profiles, reports, streams
from tests.conftest import duck_rows, rows_match

CASES = [
    (batch.tidy_loans, batch.TIDY_LOANS_SQL),
    (batch.impute_emp_title_by_group, batch.IMPUTE_EMP_TITLE_BY_GROUP_SQL),
    (batch.impute_emp_length_by_group, batch.IMPUTE_EMP_LENGTH_BY_GROUP_SQL),
    (batch.impute_int_rate_grade_mean, batch.IMPUTE_INT_RATE_GRADE_MEAN_SQL),
    (batch.impute_int_rate_grade_median, batch.IMPUTE_INT_RATE_GRADE_MEDIAN_SQL),
    (batch.impute_by_type, batch.IMPUTE_BY_TYPE_SQL),
    (batch.loan_features, batch.LOAN_FEATURES_SQL),
    (batch.log_scale_columns, batch.LOG_SCALE_COLUMNS_SQL),
    (batch.grade_bands, batch.GRADE_BANDS_SQL),
    (batch.label_encode_states, batch.LABEL_ENCODE_STATES_SQL),
    (batch.label_encode_desc, batch.LABEL_ENCODE_DESC_SQL),
    (batch.loan_clean_stage, batch.LOAN_CLEAN_STAGE_SQL),
    (batch.cleaning_lookup, batch.CLEANING_LOOKUP_SQL),
    (batch.encoding_lookup, batch.ENCODING_LOOKUP_SQL),
    (batch.serving_table_load, batch.SERVING_TABLE_LOAD_SQL),
    (batch.serving_bootstrap, batch.SERVING_BOOTSTRAP_SQL),
    (batch.loan_reporting_view, batch.LOAN_REPORTING_VIEW_SQL),
    (batch.category_vocabulary, batch.CATEGORY_VOCABULARY_SQL),
    (batch.one_hot_decode_status, batch.ONE_HOT_DECODE_STATUS_SQL),
    (batch.lookup_merge, batch.LOOKUP_MERGE_SQL),
    (batch.state_name_enrich, batch.STATE_NAME_ENRICH_SQL),
    (batch.top_loans_by_amount, batch.TOP_LOANS_BY_AMOUNT_SQL),
    (batch.export_ready, batch.EXPORT_READY_SQL),
    (batch.extract_csv_roundtrip, batch.EXTRACT_CSV_ROUNDTRIP_SQL),
    (batch.state_page_extract, batch.STATE_PAGE_EXTRACT_SQL),
    (batch.state_code_dimension, batch.STATE_CODE_DIMENSION_SQL),
    (profiles.missing_profile, profiles.MISSING_PROFILE_SQL),
    (profiles.completeness_check, profiles.COMPLETENESS_CHECK_SQL),
    (profiles.post_impute_completeness, profiles.POST_IMPUTE_COMPLETENESS_SQL),
    (profiles.describe_numeric, profiles.DESCRIBE_NUMERIC_SQL),
    (profiles.describe_categorical, profiles.DESCRIBE_CATEGORICAL_SQL),
    (profiles.value_counts, profiles.VALUE_COUNTS_SQL),
    (profiles.dashboard_choices, profiles.DASHBOARD_CHOICES_SQL),
    (profiles.column_mode_mean, profiles.COLUMN_MODE_MEAN_SQL),
    (profiles.correlation_matrix, profiles.CORRELATION_MATRIX_SQL),
    (profiles.rank_correlations, profiles.RANK_CORRELATIONS_SQL),
    (profiles.histogram, profiles.HISTOGRAM_SQL),
    (profiles.zscore, profiles.ZSCORE_SQL),
    (profiles.case_variants, profiles.CASE_VARIANTS_SQL),
    (profiles.duplicate_rows, profiles.DUPLICATE_ROWS_SQL),
    (profiles.duplicate_columns, profiles.DUPLICATE_COLUMNS_SQL),
    (profiles.co_missingness, profiles.CO_MISSINGNESS_SQL),
    (profiles.missing_by_category, profiles.MISSING_BY_CATEGORY_SQL),
    (profiles.encoding_candidates, profiles.ENCODING_CANDIDATES_SQL),
    (profiles.imputation_comparison, profiles.IMPUTATION_COMPARISON_SQL),
    (reports.default_by_tenure_income, reports.DEFAULT_BY_TENURE_INCOME_SQL),
    (reports.funding_gap_by_grade, reports.FUNDING_GAP_BY_GRADE_SQL),
    (reports.verified_amount_by_state, reports.VERIFIED_AMOUNT_BY_STATE_SQL),
    (reports.loan_gap_days_by_grade, reports.LOAN_GAP_DAYS_BY_GRADE_SQL),
    (reports.loan_delta_by_state_grade, reports.LOAN_DELTA_BY_STATE_GRADE_SQL),
    (reports.amount_box_by_grade, reports.AMOUNT_BOX_BY_GRADE_SQL),
    (reports.amount_vs_income, reports.AMOUNT_VS_INCOME_SQL),
    (reports.loans_per_month, reports.LOANS_PER_MONTH_SQL),
    (reports.avg_amount_by_state, reports.AVG_AMOUNT_BY_STATE_SQL),
    (reports.grade_share, reports.GRADE_SHARE_SQL),
    (reports.previous_by_grade, reports.PREVIOUS_BY_GRADE_SQL),
    (reports.previous_by_state_grade, reports.PREVIOUS_BY_STATE_GRADE_SQL),
    (streams.loan_stream_decode, streams.LOAN_STREAM_DECODE_SQL),
    (streams.loan_stream_until_eof, streams.LOAN_STREAM_UNTIL_EOF_SQL),
    (streams.stream_fill_statistics, streams.STREAM_FILL_STATISTICS_SQL),
    (streams.stream_impute_from_history, streams.STREAM_IMPUTE_FROM_HISTORY_SQL),
    (streams.stream_one_hot_fixed, streams.STREAM_ONE_HOT_FIXED_SQL),
    (streams.stream_lookup_codes, streams.STREAM_LOOKUP_CODES_SQL),
    (streams.stream_new_loans, streams.STREAM_NEW_LOANS_SQL),
    (streams.loan_stream_ingest, streams.LOAN_STREAM_INGEST_SQL),
    (streams.loan_stream_capture, streams.LOAN_STREAM_CAPTURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_equals_statement(spark, request, folder, job, sql):
    directory = request.getfixturevalue(folder)
    df = job(spark, directory)
    cols, expected = duck_rows(directory, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    assert rows_match(df.collect(), expected)
