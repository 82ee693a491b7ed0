"""Versions of keyed rows with the time span in which each was valid.

A version is valid from its own time until the key's next one.  Ends follow from the
beginnings alone, so the order in which batches arrive plays no part: a late row simply
lies between two versions and ends the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.session import checkpoint_root


def with_next(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add ``name``: the next greater ``order`` of the same key, null for its last row.

    Pairs of key and order are distinct.  Rows are cut into sorted ranges, and each range looks at the
    first row of the one after it, so a key with very many rows spreads over many tasks.
    """
    checkpoint_root(rows.sparkSession)
    laid = rows.repartitionByRange(key, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    firsts = laid.groupBy("_range").agg(F.min(F.struct(F.col(key).alias("key"), F.col(order).alias("order"))).alias("first"))
    # One row for each range.
    after = firsts.select("_range", F.lead("first").over(Window.orderBy("_range")).alias("_after"))
    within = Window.partitionBy("_range").orderBy(key, order)
    following = F.lead(F.struct(F.col(key).alias("key"), F.col(order).alias("order"))).over(within)
    laid = laid.withColumn("_following", following).join(F.broadcast(after), "_range")
    following = F.coalesce("_following", "_after")
    return laid.select(*(laid[c] for c in rows.columns), F.when(following["key"] == F.col(key), following["order"]).alias(name))


def merge_versions(history: DataFrame | None, batch: DataFrame, key: str, time: str) -> DataFrame:
    """The history after a batch: key, valid_from, valid_to and the batch's other columns.

    Batch rows without key or time are left out.  Of batch rows with the same key and time one is
    taken (the greatest, so that a rerun takes the same one); a stored version stays.
    """
    others = [c for c in batch.columns if c not in (key, time)]
    dated = batch.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    new = dated.groupBy(key, F.col(time).alias("valid_from")).agg(F.max(F.struct(*others)).alias("row"))
    new = new.select(key, "valid_from", *(F.col("row")[c].alias(c) for c in others))
    if history is not None:
        stored = history.drop("valid_to")
        new = stored.unionByName(new.join(stored.select(key, "valid_from"), [key, "valid_from"], "left_anti"))
    # Ends follow from the times alone, so the other columns stay where they are.
    ends = with_next(new.select(key, "valid_from"), key, "valid_from", "valid_to")
    ended = new.join(ends, [key, "valid_from"])
    return ended.select(
        key, "valid_from", "valid_to", *(F.col(c).alias(c, metadata=batch.schema[c].metadata) for c in others)
    )
