"""Proposing a schema contract for a CSV feed from the values in its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.exports import csv_fields
from tablegate.functions.time import parse_utc_timestamp

#: Percentage of a column's values that must fit its type.
FITTING = 95
_WHOLE = r"-?(?:0|[1-9]\d*)"
#: Types from narrow to wide; whatever fits none is text.
PROPOSED = {"integer": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(), "string": T.StringType()}


def _narrowest(value: Column) -> Column:
    """The narrowest type that a value fits; null for null."""
    whole = value.rlike(f"^{_WHOLE}$")
    day = F.when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(value, F.lit("yyyy-MM-dd")))
    return (
        F.when(whole & value.try_cast("int").isNotNull(), "integer")
        .when(whole & value.try_cast("bigint").isNotNull(), "long")
        .when(value.rlike(rf"^(?:{_WHOLE}(?:\.\d+)?(?:[eE][+-]?\d+)?|(?i:nan))$"), "double")
        .when(day.isNotNull(), "date")
        .when(parse_utc_timestamp(value).isNotNull(), "timestamp")
        .when(value.isNotNull(), "string")
    )


def propose_columns(lines: DataFrame) -> DataFrame:
    """Per column of a CSV feed (line_no, line): position, column_name, data_type, filled and misfits.

    The header is the commonest first line, whatever its case.  Each column gets the narrowest type
    that at least ``FITTING`` percent of its values fit; one without values is text.  Lines with
    another number of fields than the header are left out.  A feed without lines has no columns.
    """
    spark = lines.sparkSession
    plain = F.lower(F.regexp_replace(F.regexp_replace("line", "\r$", ""), "^\ufeff", ""))
    lines = lines.where(~F.col("line").rlike(r"^[\x00-\x20]*$")).select("line_no", "line", plain.alias("plain"))
    header = lines.where("line_no = 1").groupBy("plain").count().orderBy(F.desc("count"), "plain").first()
    if header is None:
        return spark.createDataFrame([], "position int, column_name string, data_type string, filled bigint, misfits bigint")
    # Quotes in a header are rare, but its commas may be quoted; the widest split that holds is the right one.
    most, one = header.plain.count(",") + 1, spark.range(1).select(F.lit(header.plain).alias("plain"))
    names = next(row for width in range(most, 0, -1) if (row := one.select(csv_fields(F.col("plain"), width)).first()[0]))
    fields = lines.where(F.col("plain") != header.plain).select(F.posexplode(csv_fields(F.col("line"), len(names))).alias("at", "value"))
    kinds = fields.groupBy("at", _narrowest(F.col("value")).alias("kind")).agg(F.count("value").alias("n"))
    # Whole numbers also fit the wider number types.
    fitting = {name: [name] for name in PROPOSED} | {"long": ["integer", "long"], "double": ["integer", "long", "double"]}
    held = (F.sum(F.when(F.col("kind").isin(kept), F.col("n")).otherwise(0)).alias(name) for name, kept in fitting.items())
    counts = kinds.groupBy("at").agg(F.sum("n").alias("filled"), *held)
    columns = spark.createDataFrame([(at, name or "") for at, name in enumerate(names)], "at int, column_name string")
    kind, fit = F.lit("string"), F.col("filled")
    for name in reversed([name for name in PROPOSED if name != "string"]):
        enough = (F.col("filled") > 0) & (100 * F.col(name) >= FITTING * F.col("filled"))
        kind, fit = F.when(enough, name).otherwise(kind), F.when(enough, F.col(name)).otherwise(fit)
    return columns.join(counts, "at", "left").select(
        (F.col("at") + 1).alias("position"), "column_name", kind.alias("data_type"),
        F.coalesce("filled", F.lit(0)).alias("filled"), F.coalesce(F.col("filled") - fit, F.lit(0)).alias("misfits"),
    )


def proposed_schema(columns: DataFrame) -> T.StructType:
    """The proposal as a schema, as contracts are published."""
    return T.StructType([T.StructField(r.column_name, PROPOSED[r.data_type]) for r in columns.orderBy("position").collect()])
