"""Each job against a DuckDB statement of its result over the same tables."""

import pytest

from compare import assert_same, duck_connection
from tablegate.plans import basics, curate, landing, reports

CASES = [
    (basics.scan_user_parquet, basics.ALL_USER_ROWS_SQL),
    (basics.write_user_parquet, basics.ALL_USER_ROWS_SQL),
    (basics.rename_card_column, basics.RENAMED_CARD_COLUMN_SQL),
    (basics.tag_modified_column, basics.RENAMED_CARD_COLUMN_SQL),
    (basics.filter_ids_up_to, basics.IDS_UP_TO_BOUND_SQL),
    (basics.query_named_view, basics.IDS_UP_TO_BOUND_SQL),
    (basics.distinct_user_rows, basics.DISTINCT_USER_ROWS_SQL),
    (basics.duplicate_rows, basics.DUPLICATE_ROWS_SQL),
    (basics.near_duplicate_users, basics.NEAR_DUPLICATE_GROUPS_SQL),
    (curate.curate_user_batch, curate.CURATED_USER_ROWS_SQL),
    (curate.curate_entry_point, curate.CURATED_USER_ROWS_SQL),
    (curate.curation_summary, curate.CURATION_SUMMARY_SQL),
    (landing.landing_daily_volume, landing.LANDING_DAILY_VOLUME_SQL),
    (landing.detect_redelivered_files, landing.REDELIVERED_PATHS_SQL),
    (landing.late_file_report, landing.LATE_FILES_SQL),
    (reports.profile_user_columns, reports.COLUMN_PROFILE_SQL),
    (reports.registrations_per_day, reports.REGISTRATIONS_PER_DAY_SQL),
    (reports.top_titles_per_country, reports.TOP_TITLES_PER_COUNTRY_SQL),
    (reports.salary_by_title_stats, reports.SALARY_BY_TITLE_SQL),
    (reports.registration_history_per_id, reports.REGISTRATION_HISTORY_SQL),
    (reports.field_changes_per_id, reports.FIELD_CHANGES_SQL),
    (reports.validate_field_formats, reports.FIELD_FORMATS_SQL),
    (reports.normalize_birthdates, reports.NORMALIZED_BIRTHDATES_SQL),
    (reports.users_sharing_email, reports.USERS_SHARING_EMAIL_SQL),
    (reports.ip_shared_by_many_ids, reports.SHARED_IPS_SQL),
    (reports.reconcile_curated_counts, reports.RECONCILED_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck_connection(data_dir), sql)
