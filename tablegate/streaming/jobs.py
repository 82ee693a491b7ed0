"""Streaming jobs over the landing tables.

Each job reads a table of ``data_dir`` as a stream of arriving Parquet files
(only names matching the table's file), runs to the end of what is
available, and returns its sink read back.  Checkpoints and sinks live below
the session's ``spark.checkpoint.dir``; restarting a job with the same work
folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.time import utc_hour_start
from tablegate.operators.columns import MODIFIED_TAG, rename_column, tag_column
from tablegate.plans.curate import contract_v1
from tablegate.session import is_directory, make_dirs, new_work_dir
from tablegate.sources.files import read_landing_table
from tablegate.streaming.common import file_stream, read_changelog, run_to_end, write_epoch
from tablegate.streaming.curation import curate_stream, dedup_within_watermark, upsert_stream
from tablegate.streaming.landing import line_status_stream, route_stream

# Event-time delay after which a repeated row is no longer recognised.
DEDUP_DELAY = "7 days"


def table_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter under which a landing table's files arrive:
    the table's own folder when it is one, else ``data_dir`` filtered to the
    table's single file."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return path, None
    return data_dir, f"{name}.parquet"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landing table of ``data_dir`` read as a stream of arriving files."""
    schema = read_landing_table(spark, data_dir, name).schema
    folder, glob = table_location(spark, data_dir, name)
    return file_stream(spark, folder, schema, glob=glob, max_files=max_files)


def _append_to_end(stream: DataFrame, work: str) -> DataFrame:
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work}/checkpoints/sink")
        .trigger(availableNow=True)
        .start(f"{work}/sink")
    )
    run_to_end(query)
    return stream.sparkSession.read.parquet(f"{work}/sink")


def stream_curate_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate each arriving user_records file on contract v1, rename and tag,
    and emit each distinct row once."""
    work = new_work_dir(spark, "stream-curate")
    folder, glob = table_location(spark, data_dir, "user_records")
    return curate_stream(spark, folder, contract_v1(spark, data_dir), work, glob=glob)


def hourly_counts(stream: DataFrame, work: str, time_col: str = "registration_dttm") -> DataFrame:
    """Rows per UTC hour of a stream, late rows included.

    The running count per hour is kept in state without a watermark (hours
    are few), emitted in update mode and written as a changelog; the result
    is the latest count per hour.
    """
    timed = stream.where(F.col(time_col).isNotNull())
    counts = timed.groupBy(utc_hour_start(F.col(time_col)).alias("window_start")).agg(
        F.count(F.lit(1)).alias("registrations")
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{work}/changelog", epoch_id)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoints/hourly")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    spark = stream.sparkSession
    latest = read_changelog(spark, f"{work}/changelog", "window_start", "registrations")
    return latest.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "registrations",
    )


def stream_registrations_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per UTC hour from the record stream, late rows included."""
    work = new_work_dir(spark, "stream-hourly")
    return hourly_counts(table_stream(spark, data_dir, "user_records"), work)


def stream_upsert_latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the record stream into a table keyed by id; late rows never win."""
    work = new_work_dir(spark, "stream-upsert")
    stream = table_stream(spark, data_dir, "user_records")
    renamed = rename_column(stream, "cc", "cc_mod")
    table = upsert_stream(renamed, work)
    return tag_column(table.select(*renamed.columns), "cc_mod", MODIFIED_TAG)


def stream_dedup_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated rows of the record stream with state bounded by a
    seven-day watermark on arrival time."""
    work = new_work_dir(spark, "stream-dedup")
    return _append_to_end(dedup_within_watermark(table_stream(spark, data_dir, "user_records"), DEDUP_DELAY), work)


def stream_route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route manifest rows as they arrive; re-deliveries by paths seen before.
    The table of decisions also keeps the violations of quarantined files."""
    work = new_work_dir(spark, "stream-route")
    routed = _append_to_end(route_stream(table_stream(spark, data_dir, "landing_files"), contract_v1(spark, data_dir)), work)
    return routed.drop("file_format", "violations")


def stream_quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed export lines as they arrive; each micro-batch's
    quarantined lines are written once to the quarantine table."""
    work = new_work_dir(spark, "stream-quarantine")
    statuses = line_status_stream(table_stream(spark, data_dir, "raw_lines"))
    columns = ["line_id", "file_name", "line_no", "reason"]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.where(F.col("status") == "quarantine").select(*columns), f"{work}/quarantine", epoch_id)

    query = (
        statuses.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    make_dirs(spark, f"{work}/quarantine")
    schema = "line_id bigint, file_name string, line_no int, reason string"
    return spark.read.schema(schema).parquet(f"{work}/quarantine").select(*columns)
