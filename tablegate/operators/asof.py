"""As-of join: each event with the state that its key had at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def attach_state(events: DataFrame, states: DataFrame, key: str, time: str) -> DataFrame:
    """Add to every event the latest state of its key that is not later than the event.

    Both frames have ``key`` and ``time`` (a timestamp), in the same types.  Returns the events' columns and
    ``state``: a struct of the state's time and its other columns, or null if there is none, or key or time is null.
    Of several states at one time the greatest is taken.  Events are never dropped or multiplied.

    A key's rows are ordered within one UTC day each; days pass on only their last state.  So no task
    sorts more than a day of one key, however busy it is.
    """
    value = F.struct(F.col(time), *(F.col(c) for c in states.columns if c not in (key, time)))
    day = F.floor(F.unix_micros(F.col("at")) / F.lit(_DAY_US))
    payload = F.struct(*events.columns)
    rows = events.select(F.col(key).alias("key"), F.col(time).alias("at"), payload.alias("event"), F.lit(None).cast(states.select(value).schema[0].dataType).alias("state"))
    placed = rows.where("key is not null and at is not null")
    known = states.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(F.col(key).alias("key"), F.col(time).alias("at"), value.alias("state"))
    both = placed.unionByName(known, allowMissingColumns=True).withColumn("day", day)

    # At equal times states come before events.
    so_far = Window.partitionBy("key", "day").orderBy("at", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("key", "day").agg(F.max("state").alias("last")).select("key", "day", F.max("last").over(earlier).alias("before"))
    found = both.withColumn("state", F.max("state").over(so_far)).where("event is not null").join(days, ["key", "day"], "left")
    found = found.select("event", F.coalesce("state", "before").alias("state"))
    return found.unionByName(rows.where("key is null or at is null").select("event", "state")).select("event.*", "state")
