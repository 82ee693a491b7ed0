"""Streaming jobs against their batch counterparts, over input the tests
stage as several files so that micro-batches, state and restarts matter."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from tablegate.functions.exports import parse_export_lines
from tablegate.operators.dedup import latest_per_key
from tablegate.plans.curate import contract_v1, curate_frame
from tablegate.plans.landing import route_files
from tablegate.session import list_names, new_work_dir
from tablegate.streaming import jobs
from tablegate.streaming.common import STATE_STORE, file_stream, run_to_end
from tablegate.streaming.curation import curate_stream, start_curate
from tablegate.streaming.landing import route_stream


def _stage(df, folder, parts):
    """Add ``df`` to ``folder`` as ``parts`` files, split by a row-number range."""
    ordered = df.withColumn("_n", F.monotonically_increasing_id())
    ordered.repartitionByRange(parts, "_n").drop("_n").write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def users(spark, sf):
    return spark.read.parquet(f"{sf}/user_records.parquet")


def test_curation_stream_gates_files_and_dedups_across_batches(spark, sf, users):
    work = new_work_dir(spark, "test-stream")
    _stage(users, f"{work}/in", 6)
    drift = spark.read.parquet(f"{sf}/user_records_drift.parquet")
    drift.coalesce(1).write.mode("append").parquet(f"{work}/in")
    contract = contract_v1(spark, sf)
    out = curate_stream(spark, f"{work}/in", contract, f"{work}/job", max_files=2)
    assert out.schema["cc_mod"].metadata == {"tag": "this column has been modified"}
    want = spark_rows(curate_frame(users, contract))
    assert spark_rows(out) == want
    quarantine = spark.read.parquet(f"{work}/job/quarantine")
    assert quarantine.count() == 7
    assert quarantine.select("file_path").distinct().count() == 1


def test_curation_stream_resumes_after_restart(spark, sf, users):
    work = new_work_dir(spark, "test-restart")
    first, second = users.randomSplit([0.5, 0.5], seed=3)
    _stage(first, f"{work}/in", 3)
    contract = contract_v1(spark, sf)
    curate_stream(spark, f"{work}/in", contract, f"{work}/job", max_files=1)
    _stage(second, f"{work}/in", 3)
    _stage(first.limit(50), f"{work}/in", 1)
    out = curate_stream(spark, f"{work}/in", contract, f"{work}/job", max_files=1)
    assert spark_rows(out) == spark_rows(curate_frame(users, contract))


def test_curation_state_is_kept_on_disk(spark, sf, users):
    work = new_work_dir(spark, "test-state")
    users.limit(20).write.parquet(f"{work}/gated/epoch=0")
    run_to_end(start_curate(spark, contract_v1(spark, sf), work))
    # Only the RocksDB store writes its snapshots as archives.
    assert any(name.endswith(".zip") for name in list_names(spark, f"{work}/checkpoints/curate/state/0/0"))
    assert spark.conf.get(STATE_STORE, None) is None


def test_hourly_counts_match_batch(spark, sf, users):
    out = jobs.stream_registrations_per_hour(spark, sf)
    batch = users.where(F.col("registration_dttm").isNotNull()).groupBy(
        F.date_trunc("hour", "registration_dttm").alias("h")
    ).count()
    assert spark_rows(out.select("window_start", "registrations")) == spark_rows(batch)
    assert out.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_hourly_counts_take_late_rows_over_batches(spark, sf, users):
    work = new_work_dir(spark, "test-hourly")
    _stage(users, f"{work}/in", 5)
    out = jobs.hourly_counts(file_stream(spark, f"{work}/in", users.schema, max_files=1), f"{work}/job")
    batch = users.where(F.col("registration_dttm").isNotNull()).groupBy(
        F.date_trunc("hour", "registration_dttm").alias("h")
    ).count()
    assert spark_rows(out.select("window_start", "registrations")) == spark_rows(batch)


def test_upsert_stream_keeps_latest(spark, sf, users):
    out = jobs.stream_upsert_latest_per_id(spark, sf)
    assert out.schema["cc_mod"].metadata == {"tag": "this column has been modified"}
    want = latest_per_key(users, "id", "registration_dttm")
    assert spark_rows(out.select("id", "registration_dttm")) == spark_rows(want.select("id", "registration_dttm"))


def test_watermark_dedup_drops_copies(spark, sf, users):
    out = jobs.stream_dedup_with_watermark(spark, sf)
    assert out.count() <= users.count()
    assert spark_rows(out.distinct()) == spark_rows(users.distinct())


def test_routing_stream_matches_batch(spark, sf):
    work = new_work_dir(spark, "test-route")
    files = spark.read.parquet(f"{sf}/landing_files.parquet")
    # Files arrive one after another in arrival order, as the stream sees them.
    ranked = files.withColumn("_k", F.ntile(4).over(Window.orderBy("arrived_ts", "file_id")))
    for k in range(1, 5):
        ranked.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(f"{work}/in")
    contract = contract_v1(spark, sf)
    stream = route_stream(file_stream(spark, f"{work}/in", files.schema, max_files=1), contract)
    q = stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start(f"{work}/out")
    q.awaitTermination()
    got = spark.read.parquet(f"{work}/out")
    assert spark_rows(got) == spark_rows(route_files(files, contract))


def test_quarantine_stream_matches_batch(spark, sf):
    out = jobs.stream_quarantine_export_lines(spark, sf)
    lines = spark.read.parquet(f"{sf}/raw_lines.parquet")
    want = parse_export_lines(lines).where(F.col("status") == "quarantine").select("line_id", "file_name", "line_no", "reason")
    assert spark_rows(out) == spark_rows(want)
