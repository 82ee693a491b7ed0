"""Readers for landing files.

The format is an exact, case-sensitive name and is never guessed from the
file extension.  Readers pass no options, so they behave as Spark's defaults:
Parquet keeps its stored schema, CSV yields string columns ``_c0``, ``_c1``,
... with the header as data, JSON Lines infers its schema and keeps bad lines
in ``_corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("parquet", "csv", "json")


def read_table(spark: SparkSession, uri: str, fmt: str = "parquet") -> DataFrame:
    """Read a file or folder in one of the supported formats."""
    if fmt == "parquet":
        return spark.read.parquet(uri)
    if fmt == "csv":
        return spark.read.csv(uri)
    if fmt == "json":
        return spark.read.json(uri)
    raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")


def read_landing_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landing table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
