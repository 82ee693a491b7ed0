"""Whole-row and keyed deduplication.

All of these are aggregations, so Spark combines repeated rows inside each map
task before the shuffle: a row repeated a third of the table's size costs one
partial-aggregate entry per task, never one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of rows equal in every column (null = null, NaN = NaN,
    0.0 = -0.0, text exact).  Map columns cannot be compared and fail."""
    return df.distinct()


def duplicate_row_report(df: DataFrame) -> DataFrame:
    """Each row that occurs more than once, with ``copies``."""
    cols = [_q(c) for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order``.

    A null ``order`` ranks below any value; among different rows that tie,
    any one.  Implemented as a ``max`` over a struct led by the ordering
    value, which Spark pre-aggregates per task, so a hot key never gathers
    its rows in one place.
    """
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(_q(order).alias("__o"), *[_q(c).alias(c) for c in others])
    best = df.where(_q(key).isNotNull()).groupBy(_q(key).alias(key)).agg(F.max(packed).alias("__b"))
    return best.select(
        *[F.col(key) if c == key else F.col("__b.__o").alias(c) if c == order else F.col("__b")[c].alias(c) for c in df.columns]
    )


def near_duplicate_groups(df: DataFrame, id_col: str = "id", time_col: str = "registration_dttm") -> DataFrame:
    """Groups of distinct rows that are equal after trimming and lower-casing
    every string column (leading/trailing spaces, tabs and line breaks).

    Output: id, registration_dttm and variants (distinct raw rows, >= 2).
    """
    distinct = df.distinct()
    norm = []
    for f in df.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.lower(F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
        norm.append(c.alias(f.name))
    grouped = distinct.select(*norm).groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("variants"))
    return grouped.where(F.col("variants") >= 2).select(_q(id_col), _q(time_col), "variants")
