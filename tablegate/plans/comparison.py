"""How the values of a new batch differ from those of an earlier one, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.rows import normalized_float
from tablegate.plans.maintenance import conformed_drift
from tablegate.sources.files import read_landing_table

#: Longer values are grouped by their SHA-256.
LONG_VALUE = 64


def _value_key(field: T.StructField) -> Column:
    """A text that is the same for equal values only; null for null and NaN."""
    value = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = F.when(~F.isnan(value), normalized_float(value))
    elif isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)
    text = value.cast("string")
    return F.when(F.length(text) <= LONG_VALUE, F.concat(F.lit("v"), text)).otherwise(F.concat(F.lit("h"), F.sha2(text, 256)))


def compare_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per column of ``old``: column_name, old_null_share, new_null_share, unseen_share and shift.

    ``unseen_share`` is the part of the new non-null values that the old batch lacks.  ``shift`` is half the sum of the
    differences between each value's shares: 0 for equal distributions, 1 when no value is shared.
    A share of nothing is null.  All columns go through one grouping, pre-aggregated in the tasks that read them.
    """
    fields = old.schema.fields

    def values(batch: DataFrame, is_new: int) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(n).alias("column"), _value_key(field).alias("value")) for n, field in enumerate(fields)))
        return batch.select(F.explode(cells).alias("cell")).select("cell.*", F.lit(1 - is_new).alias("old"), F.lit(is_new).alias("new"))

    counts = values(old, 0).unionByName(values(new.select(old.columns), 1)).groupBy("column", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    ).checkpoint()
    held = F.col("value").isNotNull()
    totals = counts.groupBy("column").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in ("old", "new")),
        *(F.coalesce(F.sum(F.when(held, F.col(side))), F.lit(0)).alias(f"{side}_values") for side in ("old", "new")),
        F.coalesce(F.sum(F.when(held & (F.col("old") == 0), F.col("new"))), F.lit(0)).alias("unseen"),
    )
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    # One row for each column, so this side is small whatever the batches hold.
    apart = counts.where(held).join(F.broadcast(totals.select("column", "old_values", "new_values")), "column").groupBy("column").agg(
        (F.sum(F.abs(share("old", "old_values") - share("new", "new_values"))) / 2).alias("shift")
    )
    names = reduce(lambda when, n: when.when(F.col("column") == n, fields[n].name), range(1, len(fields)), F.when(F.col("column") == 0, fields[0].name))
    # Columns stay in the report when neither batch has a row.
    listed = old.sparkSession.range(len(fields)).select(F.col("id").cast("int").alias("column"))
    return listed.join(totals, "column", "left").join(apart, "column", "left").select(
        names.alias("column_name"),
        (1 - share("old_values", "old_rows")).alias("old_null_share"),
        (1 - share("new_values", "new_rows")).alias("new_null_share"),
        share("unseen", "new_values").alias("unseen_share"),
        "shift",
    )


def compare_batch_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift batch's values, conformed, against those of user_records."""
    return compare_values(read_landing_table(spark, data_dir, "user_records"), conformed_drift(spark, data_dir))
