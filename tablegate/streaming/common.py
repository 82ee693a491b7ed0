"""Shared pieces of the streaming jobs: locations, idempotent micro-batch
writes and running a query to the end of its input."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegate.session import list_names, path_exists
from tablegate.sources.sinks import TargetExists, write_table


#: By default a stream skips files much older than the newest it has seen; late deliveries must count.
MAX_FILE_AGE = "36500d"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB instead of the executors' heap, unless
    the session names a state store itself.

    A query holds on to the settings it was started with, and a restarted one to those in its checkpoint.
    """
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only
    names matching ``glob``), read with ``schema``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    """Write one micro-batch's output to ``folder/epoch=<id>`` exactly once.

    A replayed micro-batch finds its folder complete and writes nothing; an
    attempt cut short left only a hidden staging folder, so the replay
    writes it again.
    """
    target = f"{folder.rstrip('/')}/epoch={epoch_id}"
    if path_exists(df.sparkSession, target):
        return
    try:
        write_table(df, target)
    except TargetExists:
        return


def compacted_through(spark: SparkSession, folder: str) -> tuple[str, int] | None:
    """The newest compacted log beside a changelog, and the last micro-batch it covers."""
    done = [int(name.removeprefix("through=")) for name in list_names(spark, f"{folder}.compacted") if name.startswith("through=")]
    return (f"{folder}.compacted/through={max(done)}", max(done)) if done else None


def changelog_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The entries that readers of a changelog go by, with their ``epoch``: the newest compacted
    log, if any, and what later micro-batches added."""
    newest = compacted_through(spark, folder)
    if newest is None:
        return spark.read.parquet(folder)
    base = spark.read.parquet(newest[0]).drop("replaced")
    later = [name for name in list_names(spark, folder) if name.startswith("epoch=") and int(name.removeprefix("epoch=")) > newest[1]]
    if not later:
        return base
    fresh = spark.read.option("basePath", folder).parquet(*(f"{folder}/{name}" for name in later))
    return base.unionByName(fresh.withColumn("epoch", F.col("epoch").cast(base.schema["epoch"].dataType)))


def latest_entries(log: DataFrame, key: str, order: str) -> DataFrame:
    """The latest entry per non-null ``key``, its ``epoch`` and ``replaced``, the number of its other entries.

    At equal times the entry stored first stays; within a micro-batch, the greatest.
    """
    columns = [c for c in log.columns if c != "epoch"]
    latest = F.max(F.struct(F.col(order).alias("at"), (-F.col("epoch")).alias("age"), F.struct(*columns).alias("row"))).alias("best")
    found = log.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(latest, (F.count("*") - 1).alias("replaced"))
    rows = [F.col("best.row")[c].alias(c, metadata=log.schema[c].metadata) for c in columns]
    return found.select(*rows, (-F.col("best.age")).alias("epoch"), "replaced")


def read_changelog(spark: SparkSession, folder: str, key: str, order: str) -> DataFrame:
    """The latest row per ``key`` of a changelog written by ``write_epoch``;
    at equal times the row stored first stays."""
    return latest_entries(changelog_entries(spark, folder), key, order).drop("epoch", "replaced")


def compact_changelog(spark: SparkSession, folder: str, key: str, order: str) -> DataFrame:
    """Fold a changelog into one entry per ``key`` and return these with ``replaced``, the entries each one replaced.

    The compacted log lies beside the changelog and counts from the moment it is complete; readers
    then skip the micro-batches that it covers.  These stay on storage, for readers that have begun,
    until the owner of the table removes them (``superseded_epochs`` lists them).  The stream
    that feeds the changelog may go on meanwhile.  Compacting again without new entries writes nothing.
    """
    epochs = [int(name.removeprefix("epoch=")) for name in list_names(spark, folder) if name.startswith("epoch=")]
    newest = compacted_through(spark, folder)
    if newest and newest[1] >= max(epochs, default=-1):
        return spark.read.parquet(newest[0]).drop("epoch").withColumn("replaced", F.lit(0).cast("long"))
    # Entries of micro-batches that arrive from now on stay outside.
    last = max(epochs)
    target = f"{folder}.compacted/through={last}"
    write_table(latest_entries(changelog_entries(spark, folder).where(F.col("epoch") <= last), key, order), target)
    return spark.read.parquet(target).drop("epoch")


def superseded_epochs(spark: SparkSession, folder: str) -> list[str]:
    """Folders of micro-batches that the newest compacted log covers."""
    newest = compacted_through(spark, folder)
    names = [name for name in list_names(spark, folder) if name.startswith("epoch=")]
    return [f"{folder}/{name}" for name in names if newest and int(name.removeprefix("epoch=")) <= newest[1]]


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
