"""Merging batches into curated tables: append-new-rows, keyed upsert, diff.

Row equality is whole-row with null = null, NaN = NaN and 0.0 = -0.0
(Spark's EXCEPT, an anti join on null-safe keys with normalised floats).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.operators.dedup import latest_per_key


def new_rows(batch: DataFrame, target: DataFrame, key: str | None = None) -> DataFrame:
    """Distinct rows of ``batch`` that ``target`` does not hold.

    With ``key``, the target is first narrowed to rows whose key (null-safe)
    occurs in the batch: equal rows have equal keys, so the result is the
    same, but only those candidates reach the whole-row comparison instead
    of the whole target.
    """
    batch = batch.select(*target.columns)
    if key is not None:
        keys = batch.select(F.col(key).alias("_k")).distinct()
        target = target.join(keys, target[key].eqNullSafe(keys["_k"]), "left_semi")
    return batch.subtract(target)


def append_new_rows(batch: DataFrame, target_uri: str, key: str | None = "id", schema: T.StructType | None = None) -> int:
    """Append to the Parquet table at ``target_uri`` only rows it lacks.

    Rerunning with the same batch adds nothing.  Files are committed by
    Spark's output committer, so a failed append leaves the table as it was.
    ``schema`` is the table's, if its files have different ones; columns that
    a file lacks are null.  Returns the number of rows appended.
    """
    spark = batch.sparkSession
    target = (spark.read.schema(schema) if schema else spark.read).parquet(target_uri)
    fresh = new_rows(batch, target, key if key in target.columns else None)
    staged = fresh.checkpoint(eager=True)
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(target_uri)
    return n


def upsert_latest(target: DataFrame, batch: DataFrame, key: str = "id", order: str = "registration_dttm") -> DataFrame:
    """The keyed table after merging ``batch``: per key the row with the
    greatest ``order`` (null lowest); new keys are inserted.  Idempotent.

    A stored row is replaced only by a later one: at equal times it stays.
    ``target`` has one row per key.  The batch is reduced to one row per key
    first, then one join decides.
    """
    batch = latest_per_key(batch.select(*target.columns).where(F.col(key).isNotNull()), key, order)
    stored, new = target.where(F.col(key).isNotNull()).alias("stored"), batch.alias("new")
    before, after = F.col(f"stored.{order}"), F.col(f"new.{order}")
    newer = F.col(f"stored.{key}").isNull() | (after.isNotNull() & (before.isNull() | (after > before)))
    merged = stored.join(new, F.col(f"stored.{key}") == F.col(f"new.{key}"), "full_outer")
    return merged.select(
        *(
            F.when(newer, F.col(f"new.{c}")).otherwise(F.col(f"stored.{c}")).alias(c, metadata=target.schema[c].metadata)
            for c in target.columns
        )
    )


def snapshot_diff(old: DataFrame, new: DataFrame, key: str | None = None) -> DataFrame:
    """Distinct rows present in exactly one snapshot, with change
    'added' (only in ``new``) or 'removed' (only in ``old``).

    Both sides are tagged and grouped once by all columns.  With ``key``, by
    which ``new`` was stored (``write_by_key``), only the rows of ``old`` are
    shuffled, to where ``new`` has their key: equal rows have equal keys.
    """
    if key is not None:
        old = old.repartition(int(old.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    both = old.withColumn("_new", F.lit(False)).union(new.select(*old.columns).withColumn("_new", F.lit(True)))
    sides = both.groupBy(*old.columns).agg(F.min("_new").alias("_only_new"), F.max("_new").alias("_any_new"))
    change = F.when(F.col("_only_new"), "added").otherwise("removed").alias("change")
    return sides.where(F.col("_only_new") == F.col("_any_new")).select(*old.columns, change)
