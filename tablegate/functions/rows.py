"""Whole-row equality helpers.

Rows are equal when all columns are: null equals null, NaN equals NaN,
0.0 equals -0.0 and text compares exactly.  Spark's grouping and ``<=>``
already follow these rules; the helpers below make them explicit where a
value is hashed or compared outside a grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalized_float(c: Column) -> Column:
    """One representation for NaN and for +/-0.0, so hashes agree with equality."""
    return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0.0, F.lit(0.0)).otherwise(c)


def normalized_columns(df: DataFrame) -> list[Column]:
    out = []
    for f in df.schema.fields:
        c = F.col("`" + f.name.replace("`", "``") + "`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = normalized_float(c)
        out.append(c)
    return out


def row_digest(df: DataFrame, seed: int | None = None) -> Column:
    """SHA-256 (32 bytes) of a row of flat columns, the same for equal rows only.

    Each value is written with its length, so neighbouring values can't run into
    each other; null has a mark of its own.  Times count in microseconds.
    """
    parts = [F.lit("" if seed is None else f"{seed};")]
    for c, f in zip(normalized_columns(df), df.schema.fields, strict=True):
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of a row for sketches; nulls keep their place."""
    columns = normalized_columns(df)
    return F.xxhash64(*columns, *[c.isNull() for c in columns])
