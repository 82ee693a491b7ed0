"""Map a drifted user batch (contract userdata v2) onto contract v1.

v2 differs from v1 in four columns: id is bigint, cc is named cc_number,
birthdate is a date, salary is text with thousands commas, and a phone column
is added.  Conforming renames, casts and drops, all with JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.text import decimal_number

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _id_as_int(c: Column) -> Column:
    return F.when(c.between(INT_MIN, INT_MAX), c.cast("int"))


def _birthdate_text(c: Column) -> Column:
    # M/D/YYYY without leading zeros, as in the v1 landing batches.
    return F.date_format(c, "M/d/yyyy")


def _salary_number(c: Column) -> Column:
    return decimal_number(F.trim(F.regexp_replace(c, ",", "")))


def conform_drifted(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The drifted batch in contract v1's 13 columns and order, repeats kept.

    The columns of ``keep`` follow unchanged; others are dropped."""
    return df.select(
        "registration_dttm",
        _id_as_int(F.col("id")).alias("id"),
        "first_name",
        "last_name",
        "email",
        "gender",
        "ip_address",
        F.col("cc_number").alias("cc"),
        "country",
        _birthdate_text(F.col("birthdate")).alias("birthdate"),
        _salary_number(F.col("salary")).alias("salary"),
        "title",
        "comments",
        *keep,
    )


def cast_losses(df: DataFrame) -> DataFrame:
    """Per conformed column, how many non-null source values became null."""
    return df.agg(
        F.count_if(F.col("id").isNotNull() & _id_as_int(F.col("id")).isNull()).alias("id"),
        F.count_if(F.col("birthdate").isNotNull() & _birthdate_text(F.col("birthdate")).isNull()).alias("birthdate"),
        F.count_if(F.col("salary").isNotNull() & _salary_number(F.col("salary")).isNull()).alias("salary"),
    )
