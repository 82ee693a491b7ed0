"""Calendar results do not depend on the session time zone."""

import pytest

from compare import assert_same, duck_connection
from tablegate.plans import landing, maintenance, reports

CASES = [
    (reports.registrations_per_day, reports.REGISTRATIONS_PER_DAY_SQL),
    (reports.field_changes_per_id, reports.FIELD_CHANGES_SQL),
    (maintenance.write_curated_by_day, maintenance.DAY_PARTITIONED_ROWS_SQL),
    (maintenance.backfill_by_month, maintenance.MONTH_PARTITIONED_ROWS_SQL),
    (landing.landing_daily_volume, landing.LANDING_DAILY_VOLUME_SQL),
    (landing.late_file_report, landing.LATE_FILES_SQL),
]


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_same_answer_in_another_zone(far_zone, sf, job, sql):
    assert_same(job(far_zone, sf), duck_connection(sf), sql)
