"""Key filters and parameterised SQL over a named view."""

from __future__ import annotations

from numbers import Integral, Real

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _bound_value(bound):
    if isinstance(bound, bool) or not isinstance(bound, (Integral, Real)):
        raise TypeError(f"bound must be a number, not {type(bound).__name__}: {bound!r}")
    return bound


def filter_id_threshold(df: DataFrame, bound, key: str = "id") -> DataFrame:
    """Rows whose ``key`` is not null and at most ``bound`` (inclusive).

    The bound is a value, never SQL text; the comparison reaches the Parquet
    scan as a pushed filter.
    """
    value = _bound_value(bound)
    col = F.col("`" + key + "`")
    return df.where(col.isNotNull() & (col <= F.lit(value)))


def sql_view(spark: SparkSession, df: DataFrame, view_name: str, query: str, **params) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and run ``query``.

    Parameters are bound with Spark's named parameter markers (``:name``), so
    their values are never spliced into the SQL text: a text bound such as
    ``'0 OR 1=1'`` compared with a number fails instead of matching every row.
    """
    df.createOrReplaceTempView(view_name)
    return spark.sql(query, args=params)
