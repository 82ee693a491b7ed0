"""Streaming curation of user record files.

Two queries, each restartable from its own checkpoint:

1. The gate reads the stream of arriving files, takes only the list of
   files of each micro-batch (bounded per trigger), fingerprints their
   footers on executors and checks each distinct footer shape against the
   contract before any row of those files is read.  Rows of passing
   files are written to a gated zone, violations of failing files to a
   quarantine zone (one folder per micro-batch, written once).
2. The curation stream reads the gated zone, renames and tags the card
   column and drops every row equal to one emitted before (the state
   store keeps a 32-byte digest per distinct row), writing to a Parquet file sink whose commit log makes each
   micro-batch visible exactly once.

Also here: the latest row per id as a streaming aggregate, and
deduplication whose state is bounded by a watermark on arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.rows import row_digest
from tablegate.operators.columns import MODIFIED_TAG, rename_column, tag_column
from tablegate.operators.contracts import audit_file_list
from tablegate.session import make_dirs, readable_path
from tablegate.streaming.common import MAX_FILE_AGE, read_changelog, run_to_end, state_on_disk, write_epoch

ROW_KEY = "_row_key"
VIOLATION_SCHEMA = "file_path string, rule string, column_name string, expected_type string, actual_type string"
# Files the gate takes per micro-batch unless told otherwise; bounds the
# per-batch file list and footer checks.
GATE_FILES_PER_TRIGGER = 1000


def _gate(contract: T.StructType, gated: str, quarantine: str):
    names = [f.name for f in contract.fields]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        audit = audit_file_list(spark, batch.select("file_path").distinct(), contract).collect()
        passing = [readable_path(r["file_path"]) for r in audit if r["verdict"] == "pass"]
        failing = [
            (r["file_path"], v["rule"], v["column_name"], v["expected_type"], v["actual_type"])
            for r in audit
            if r["verdict"] != "pass"
            for v in r["violations"]
        ]
        if failing:
            write_epoch(spark.createDataFrame(failing, VIOLATION_SCHEMA), quarantine, epoch_id)
        if passing:
            write_epoch(spark.read.parquet(*passing).select(*names), gated, epoch_id)

    return handle


def start_gate(
    spark: SparkSession,
    source: str,
    contract: T.StructType,
    work: str,
    glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
):
    """Start the gate query over the files arriving in ``source``.

    With ``available_now`` it processes what is there and stops; otherwise
    it keeps polling every ``interval``.
    """
    # Files are listed without being opened, so one that is cut short can't stop the stream.
    columns = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(columns).option("maxFileAge", MAX_FILE_AGE)
    reader = reader.option("maxFilesPerTrigger", int(max_files or GATE_FILES_PER_TRIGGER))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.load(source).select(F.col("_metadata.file_path").alias("file_path"))
    writer = stream.writeStream.foreachBatch(_gate(contract, f"{work}/gated", f"{work}/quarantine")).option(
        "checkpointLocation", f"{work}/checkpoints/gate"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_curate(
    spark: SparkSession,
    contract: T.StructType,
    work: str,
    max_files: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
):
    """Start the curation query from the gated zone into ``work/sink``."""
    make_dirs(spark, f"{work}/gated")
    reader = spark.readStream.schema(contract).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    rows = reader.parquet(f"{work}/gated")
    tagged = tag_column(rename_column(rows, "cc", "cc_mod"), "cc_mod", MODIFIED_TAG)
    curated = tagged.withColumn(ROW_KEY, row_digest(tagged)).dropDuplicates([ROW_KEY]).drop(ROW_KEY)
    writer = (
        curated.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work}/checkpoints/curate")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with state_on_disk(spark):
        return writer.start(f"{work}/sink")


def curate_stream(
    spark: SparkSession,
    source: str,
    contract: T.StructType,
    work: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Run gate and curation to the end of the available files; return the sink."""
    run_to_end(start_gate(spark, source, contract, work, glob, max_files))
    query = start_curate(spark, contract, work, max_files)
    run_to_end(query)
    return read_sink(spark, contract, work)


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """One row per violation of each file that the gate set aside: batch_id (the micro-batch that
    judged the file), file_path, rule, column_name, expected_type and actual_type."""
    make_dirs(spark, f"{work}/quarantine")
    found = spark.read.schema(f"{VIOLATION_SCHEMA}, epoch long").parquet(f"{work}/quarantine")
    return found.select(F.col("epoch").alias("batch_id"), *found.columns[:-1])


def read_sink(spark: SparkSession, contract: T.StructType, work: str) -> DataFrame:
    """The committed rows of the curation sink (empty when none yet)."""
    empty = spark.createDataFrame([], contract)
    schema = tag_column(rename_column(empty, "cc", "cc_mod"), "cc_mod", MODIFIED_TAG).schema
    return spark.read.schema(schema).parquet(f"{work}/sink")


def _changelog_writer(folder: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, folder, epoch_id)

    return handle


def upsert_stream(stream: DataFrame, work: str, key: str = "id", order: str = "registration_dttm") -> DataFrame:
    """Merge a stream of rows into a table keyed by ``key`` keeping the row
    with the greatest ``order`` (null lowest): a streaming max over a struct
    led by ``order``, so a late row never replaces a newer one.  Updated keys
    of each micro-batch go to a changelog; the table is its latest row per key.
    """
    others = [c for c in stream.columns if c not in (key, order)]
    best = stream.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in others])).alias("b")
    )
    flat = best.select(*[F.col(key) if c == key else F.col("b")[c].alias(c) for c in stream.columns])
    query = (
        flat.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(f"{work}/changelog"))
        .option("checkpointLocation", f"{work}/checkpoints/upsert")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    spark = stream.sparkSession
    return read_changelog(spark, f"{work}/changelog", key, order)


def dedup_within_watermark(stream: DataFrame, delay: str = "7 days") -> DataFrame:
    """Drop rows equal to one that arrived within ``delay`` before them.

    The watermark runs on arrival time, so a row is never late, whatever its
    registration time.  State for a row is dropped once the delay has passed; a copy
    that arrives later than that is kept.
    """
    arrived = stream.withColumn(ROW_KEY, row_digest(stream)).withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", delay)
    return arrived.dropDuplicatesWithinWatermark([ROW_KEY]).drop(ROW_KEY, "_arrived")
