"""A curated table that knows which deliveries brought each of its rows.

Deliveries overlap, but the table holds each distinct row once:

    <table>/rows                     the rows, each with its digest
    <table>/deliveries/delivery=...  the digests of all rows that a delivery brought

So a delivery can be withdrawn by its digests alone.  Only the files that hold rows
which no other delivery brought are rewritten.  Every step can be repeated after a stop.
One delivery or withdrawal may run on a table at a time.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.rows import row_digest
from tablegate.session import path_exists, rename_path
from tablegate.sources.replace import remove_matching
from tablegate.sources.sinks import write_table

DIGEST = "row_digest"


def _digests_path(table: str, delivery: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", delivery):
        raise ValueError(f"{delivery!r} cannot name a delivery; use letters, digits, '.', '_' and '-'")
    return f"{table}/deliveries/delivery={delivery}"


def read_delivered(spark: SparkSession, table: str) -> DataFrame:
    """The rows that the table's deliveries brought, each once."""
    return spark.read.parquet(f"{table}/rows").drop(DIGEST)


def deliver(batch: DataFrame, table: str, delivery: str) -> None:
    """Add the rows of a delivery that the table lacks, and note all that it brought.

    The same delivery may come again, which changes nothing or completes a stopped run.  Other rows
    under its name are refused, as the name would no longer say what to withdraw.
    """
    spark, noted, stored = batch.sparkSession, _digests_path(table, delivery), f"{table}/rows"
    rows = batch.withColumn(DIGEST, row_digest(batch))
    # The digests go first: whatever a stopped run then adds can be withdrawn.
    if not path_exists(spark, noted):
        write_table(rows.select(DIGEST).distinct(), noted)
    elif not rows.join(spark.read.parquet(noted), DIGEST, "left_anti").isEmpty():
        raise ValueError(f"delivery {delivery} came before with other rows")
    if path_exists(spark, stored):
        rows = rows.join(spark.read.parquet(stored).select(DIGEST), DIGEST, "left_anti").select(*batch.columns, DIGEST)
    rows.distinct().write.mode("append").parquet(stored)


def withdraw(spark: SparkSession, table: str, delivery: str) -> int:
    """Remove the rows that only this delivery brought; returns their number.

    A delivery that never came, or was withdrawn before, has none.  Its digests are set aside last, in a
    hidden folder, so a stopped withdrawal is completed by another one.
    """
    noted = _digests_path(table, delivery)
    if not path_exists(spark, noted):
        return 0
    # The names are text, also where they look like numbers or dates.
    every = spark.read.schema(f"{DIGEST} binary, delivery string").parquet(f"{table}/deliveries")
    others = every.where(F.col("delivery") != delivery).select(DIGEST)
    removed = 0
    if path_exists(spark, f"{table}/rows"):
        removed = remove_matching(f"{table}/rows", spark.read.parquet(noted).join(others, DIGEST, "left_anti"), DIGEST)
    if not rename_path(spark, noted, f"{table}/deliveries/.withdrawn-{delivery}-{uuid.uuid4().hex[:12]}"):
        raise RuntimeError(f"could not set the digests of delivery {delivery} aside")
    return removed
