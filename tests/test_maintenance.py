"""Merges, backfills, partitioned writes and multi-source curation."""

from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_connection
from tablegate.operators.merge import append_new_rows, snapshot_diff, upsert_latest
from tablegate.plans import maintenance, curate
from tablegate.session import list_files
from tablegate.sources.sinks import TargetExists, write_by_key, write_table

TAG = {"tag": "this column has been modified"}


@pytest.mark.parametrize(
    "job,sql",
    [
        (maintenance.conform_drifted_batch, maintenance.CONFORMED_DRIFT_SQL),
        (maintenance.incremental_curate_append, maintenance.APPENDED_ROWS_SQL),
        (maintenance.backfill_by_month, maintenance.MONTH_PARTITIONED_ROWS_SQL),
        (maintenance.write_curated_by_day, maintenance.DAY_PARTITIONED_ROWS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), duck_connection(sf), sql)


def test_upsert_keeps_latest_per_id(spark, sf):
    out = maintenance.upsert_latest_per_id(spark, sf)
    assert out.schema["cc_mod"].metadata == TAG
    assert out.columns == curate.curate_user_batch(spark, sf).columns
    assert out.count() == out.select("id").distinct().count()
    assert out.where(F.col("id").isNull()).count() == 0
    users = spark.read.parquet(f"{sf}/user_records.parquet").select("id", "registration_dttm")
    drift = maintenance.conformed_drift(spark, sf).select("id", "registration_dttm")
    best = users.unionByName(drift).where(F.col("id").isNotNull()).groupBy("id").agg(F.max("registration_dttm").alias("m"))
    joined = out.join(best, "id")
    assert joined.count() == out.count()
    assert joined.where(~F.col("registration_dttm").eqNullSafe(F.col("m"))).count() == 0


def test_upsert_is_idempotent_and_ignores_older_rows(spark):
    # Made-up keyed rows for the test; a null time ranks lowest.
    schema = "id int, registration_dttm string, v string"
    target = spark.createDataFrame(
        [(1, None, "a"), (2, "2025-01-02 00:00:00", "b")], schema
    ).withColumn("registration_dttm", F.col("registration_dttm").cast("timestamp"))
    batch = spark.createDataFrame(
        [(1, "2025-01-01 00:00:00", "c"), (2, "2024-01-01 00:00:00", "old"), (3, None, "new"), (None, None, "x")],
        "id int, registration_dttm string, v string",
    ).withColumn("registration_dttm", F.col("registration_dttm").cast("timestamp"))
    once = upsert_latest(target, batch)
    twice = upsert_latest(once, batch)
    got = {r["id"]: r["v"] for r in once.collect()}
    assert got == {1: "c", 2: "b", 3: "new"}
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_append_adds_only_missing_rows(spark, scratch):
    # Made-up rows for the test, with NaN and -0.0 to exercise equality.
    df = spark.createDataFrame([(1, float("nan")), (2, 0.0), (3, None), (None, 5.0)], "id int, x double")
    write_table(df, scratch)
    batch = spark.createDataFrame(
        [(1, float("nan")), (2, -0.0), (4, 1.0), (4, 1.0), (None, 5.0), (None, 6.0)], "id int, x double"
    )
    assert append_new_rows(batch, scratch) == 2
    assert append_new_rows(batch, scratch) == 0
    assert spark.read.parquet(scratch).count() == 6


def test_snapshot_diff_marks_sides(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id int, v string")
    new = spark.createDataFrame([(1, "a"), (3, "c")], "id int, v string")
    got = sorted(tuple(r) for r in snapshot_diff(old, new).collect())
    assert got == [(2, "b", "removed"), (3, "c", "added")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_stored_by_key_stay_where_they_are(spark, scratch):
    # Made-up rows, one key being null and one text holding a quote.
    rows = spark.createDataFrame([(n, f"it's {n}") for n in range(50)] + [(None, "x")], "id int, v string")
    stored = write_by_key(rows, f"{scratch}/it's", "id")
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
    assert stored.inputFiles() and all("/it's/" in unquote(path) for path in stored.inputFiles())
    assert "Exchange" not in _plan(stored.groupBy("id").count())
    with pytest.raises(TargetExists):
        write_by_key(rows, f"{scratch}/it's", "id")
    assert not [table.name for table in spark.catalog.listTables() if table.name.startswith("by_key_")]


def test_snapshots_compared_by_key(spark, scratch):
    # Made-up snapshots; rows without a key count like any other.
    old = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "n"), (None, "m"), (4, None)], "id int, v string")
    new = write_by_key(spark.createDataFrame([(1, "a"), (2, "c"), (None, "n"), (4, None)], "id int, v string"), scratch, "id")
    assert sorted(map(str, snapshot_diff(old, new, "id").collect())) == sorted(map(str, snapshot_diff(old, new).collect()))
    assert snapshot_diff(old, new, "id").count() == 3


def test_curated_snapshots_shuffle_only_the_old_one(spark, sf):
    plan = _plan(maintenance.curated_snapshot_diff(spark, sf))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.index("Union") < plan.index("Exchange")


def test_backfill_touches_one_month_only(spark, sf):
    out = maintenance.backfill_by_month(spark, sf)
    assert out.schema["cc_mod"].metadata == TAG
    folder = out.inputFiles()[0].rsplit("/", 2)[0]
    months = {p.rsplit("/", 2)[1] for p in list_files(spark, folder, ".parquet")}
    assert "registration_month=2025-03" in months and len(months) > 2


def test_day_folders_hold_their_day(spark, sf):
    out = maintenance.write_curated_by_day(spark, sf)
    assert out.schema["cc_mod"].metadata == TAG
    mismatch = out.where(
        F.col("registration_dttm").isNotNull()
        & (F.to_date(F.col("registration_dttm")) != F.col("registration_date"))
    )
    assert mismatch.count() == 0


def test_all_sources_contains_each_source(spark, sf):
    out = maintenance.curate_all_sources(spark, sf)
    assert out.schema["cc_mod"].metadata == TAG
    assert out.count() == out.distinct().count()
    parquet = curate.curate_user_batch(spark, sf)
    assert parquet.subtract(out.select(*parquet.columns)).count() == 0
