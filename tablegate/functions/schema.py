"""Schema contracts as column values.

A schema (a contract document, a Parquet footer or a DataFrame's own schema)
is represented as an array of ``(name, type_json, type_name)`` structs:
``type_json`` is the canonical JSON of the column's data type, so comparing it
is exact type equality with nested field order, nullability and metadata
included, while top-level nullability and metadata are left out;
``type_name`` is Spark's SQL name for the type (``int``, ``bigint``, ...).

Violations of a schema against a contract are computed with higher-order array
functions, so whole registries or file listings are checked in one Spark job.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS_TYPE = "array<struct<name:string,type_json:string,type_name:string>>"

VIOLATION_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("rule", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("expected_type", T.StringType()),
            T.StructField("actual_type", T.StringType()),
        ]
    )
)


def schema_fields(schema: T.StructType) -> list[dict]:
    """The canonical field list of a StructType."""
    return [
        {
            "name": f.name,
            "type_json": f.dataType.json(),
            "type_name": f.dataType.simpleString(),
        }
        for f in schema.fields
    ]


def _schema_parser():
    """Build the schema-JSON parser as a closure.

    Spark ships a closure to executors by value, so parsing works on workers
    without the package installed there.
    """

    def parse(text):
        import json

        from pyspark.sql.types import StructType

        if text is None:
            return None
        try:
            value = json.loads(text)
            if not isinstance(value, dict) or value.get("type") != "struct":
                return None
            return StructType.fromJson(value)
        except Exception:
            return None

    return parse


parse_schema_json = _schema_parser()
parse_schema_json.__doc__ = "Parse a schema in Spark's JSON form; None when it is not one."


def _canonical_fields_udf():
    parse = _schema_parser()

    def canonical(docs: pd.Series) -> pd.Series:
        import json

        def one(text):
            schema = parse(text)
            if schema is None:
                return None
            return json.dumps(
                [
                    {"name": f.name, "type_json": f.dataType.json(), "type_name": f.dataType.simpleString()}
                    for f in schema.fields
                ]
            )

        return docs.map(one)

    # Marked so that a plan which refers to the result twice doesn't parse twice.
    return F.pandas_udf(canonical, T.StringType()).asNondeterministic()


def fields_from_json(schema_json: Column) -> Column:
    """Column of schema JSON text -> field array; null when it does not parse.

    Parsing uses Spark's own schema JSON reader (a small vectorised helper);
    everything after it stays in JVM expressions.
    """
    return F.from_json(_canonical_fields_udf()(schema_json), FIELDS_TYPE)


def fields_literal(schema: T.StructType) -> Column:
    """A schema known on the driver as a field-array literal."""
    return F.from_json(F.lit(json.dumps(schema_fields(schema))), FIELDS_TYPE)


def _violation(rule: str, name: Column, expected: Column, actual: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        name.cast("string").alias("column_name"),
        expected.cast("string").alias("expected_type"),
        actual.cast("string").alias("actual_type"),
    )


def violations(actual: Column, expected: Column) -> Column:
    """All contract violations of ``actual`` against ``expected``.

    * missing: a contract name absent from the table (case-sensitive);
    * type: present with another data type (exact, no widening);
    * extra: a table column absent from the contract;
    * count: the numbers of columns differ (column_name null).
    """
    null = F.lit(None).cast("string")
    missing = F.transform(
        F.filter(expected, lambda e: ~F.exists(actual, lambda a: a["name"] == e["name"])),
        lambda e: _violation("missing", e["name"], e["type_name"], null),
    )
    retyped = F.transform(
        F.filter(
            expected,
            lambda e: F.exists(actual, lambda a: a["name"] == e["name"])
            & (F.filter(actual, lambda a: a["name"] == e["name"])[0]["type_json"] != e["type_json"]),
        ),
        lambda e: _violation(
            "type",
            e["name"],
            e["type_name"],
            F.filter(actual, lambda a: a["name"] == e["name"])[0]["type_name"],
        ),
    )
    extra = F.transform(
        F.filter(actual, lambda a: ~F.exists(expected, lambda e: e["name"] == a["name"])),
        lambda a: _violation("extra", a["name"], null, a["type_name"]),
    )
    count = F.when(
        F.size(actual) != F.size(expected), F.array(_violation("count", null, null, null))
    ).otherwise(F.array().cast(VIOLATION_TYPE))
    return F.concat(missing, retyped, extra, count)


def has_repeated_name(fields: Column) -> Column:
    return F.size(F.array_distinct(F.transform(fields, lambda f: f["name"]))) != F.size(fields)


def signature(fields: Column) -> Column:
    """``name:type`` pairs sorted by name (byte order), joined by ','."""
    pairs = F.array_sort(
        F.array_distinct(
            F.transform(fields, lambda f: F.struct(f["name"].alias("n"), f["type_name"].alias("t")))
        )
    )
    return F.array_join(F.transform(pairs, lambda p: F.concat(p["n"], F.lit(":"), p["t"])), ",")
