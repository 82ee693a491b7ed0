"""Writers for curated output.

``write_table`` writes Parquet to a target that must not exist yet.  The data
is first written to a hidden staging folder next to the target and renamed
into place once Spark's commit has finished, so a stopped run never leaves a
target that reads as complete, and a rerun with the same arguments can still
complete it.  A target that an earlier run completed is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablegate.session import delete_own_path, path_exists, rename_path


class TargetExists(FileExistsError):
    """The write target exists already; it is left unchanged."""


def _staging_path(uri: str) -> str:
    base = uri.rstrip("/")
    parent, _, name = base.rpartition("/")
    return f"{parent}/.{name}.staging-{uuid.uuid4().hex[:12]}"


def cap_partitions(df: DataFrame, max_files: int | None) -> DataFrame:
    """Limit the number of output partitions to ``max_files`` (an upper bound).

    Partitions are merged in place (``coalesce``), which never adds
    partitions, so a cap never makes more files than no cap would.  A small
    cap also narrows the stage that feeds the write; keep it at or above the
    cluster's core count for large tables.
    """
    if max_files is None:
        return df
    if int(max_files) < 1:
        raise ValueError("max_files must be at least 1")
    return df.coalesce(int(max_files))


def write_table(
    df: DataFrame,
    uri: str,
    max_files: int | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as Parquet to a new location ``uri`` and return it.

    ``max_files`` caps the number of data files (no cap by default).
    ``partition_by`` writes one folder per value of those columns.
    """
    spark = df.sparkSession
    if path_exists(spark, uri):
        raise TargetExists(f"[PATH_ALREADY_EXISTS] {uri} exists; refusing to overwrite")
    out = cap_partitions(df, max_files)
    staging = _staging_path(uri)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(staging)
    except Exception:
        delete_own_path(spark, staging)
        raise
    if not rename_path(spark, staging, uri):
        delete_own_path(spark, staging)
        raise TargetExists(f"[PATH_ALREADY_EXISTS] {uri} appeared while writing")
    return uri


def write_by_key(df: DataFrame, uri: str, key: str) -> DataFrame:
    """Write ``df`` as Parquet to a new location ``uri``, its rows dealt out to files by ``key``; return it read back.

    Spark knows of the returned table that equal keys lie together, so a join
    or grouping on ``key`` does not shuffle its rows.  There are as many
    buckets as ``spark.sql.shuffle.partitions``.  Best for tables with few rows per key.
    """
    spark = df.sparkSession
    if path_exists(spark, uri):
        raise TargetExists(f"[PATH_ALREADY_EXISTS] {uri} exists; refusing to overwrite")
    staging, name = _staging_path(uri), f"by_key_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        df.write.bucketBy(buckets, key).format("parquet").option("path", staging).saveAsTable(name)
    except Exception:
        delete_own_path(spark, staging)
        raise
    if not rename_path(spark, staging, uri):
        spark.sql(f"DROP TABLE {name}")
        delete_own_path(spark, staging)
        raise TargetExists(f"[PATH_ALREADY_EXISTS] {uri} appeared while writing")
    # Only a catalog entry carries the buckets; the table read through it outlives the entry, as do its files.
    location = uri.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def write_text_document(spark: SparkSession, text: str, uri: str) -> str:
    """Write one text document as a single file in a new folder ``uri``."""
    if path_exists(spark, uri):
        raise TargetExists(f"[PATH_ALREADY_EXISTS] {uri} exists; refusing to overwrite")
    staging = _staging_path(uri)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(staging)
    if not rename_path(spark, staging, uri):
        delete_own_path(spark, staging)
        raise TargetExists(f"[PATH_ALREADY_EXISTS] {uri} appeared while writing")
    return uri
