"""Columns added to a table that has rows already.

Stored files are left as they are: read with the wider schema, they hold nulls
in the added columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def extended(schema: T.StructType, *added: T.StructField) -> T.StructType:
    """``schema`` with nullable columns added at its end.

    A name that differs from another in letter case only is refused too, since Spark
    would not tell the two apart.
    """
    names = {name.lower() for name in schema.names}
    for field in added:
        if field.name.lower() in names:
            raise ValueError(f"the table has a column {field.name} already")
        names.add(field.name.lower())
    return T.StructType([*schema.fields, *(T.StructField(f.name, f.dataType, True, f.metadata) for f in added)])


def widened(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """``batch`` in the columns and order of ``schema``, with nulls where it lacks a column.

    A column that ``schema`` lacks is refused, not dropped.
    """
    unknown = [name for name in batch.columns if name not in schema.names]
    if unknown:
        raise ValueError(f"the table has no column {', '.join(unknown)}")
    held = set(batch.columns)
    return batch.select(
        *(F.col(f"`{f.name}`") if f.name in held else F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema)
    )
