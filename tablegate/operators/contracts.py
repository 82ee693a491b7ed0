"""Schema contracts: load, validate, require, export, audit files, registries.

A contract is a schema in Spark's own JSON form.  A table passes it when every
contract name is present (case-sensitive, order ignored), each has exactly the
contract's data type and both have the same number of columns.  The check only
looks at schemas, so its cost does not grow with the rows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.schema import (
    fields_from_json,
    fields_literal,
    has_repeated_name,
    parse_schema_json,
    schema_fields,
    signature,
    violations,
)
from tablegate.sources.sinks import write_text_document

VIOLATION_COLUMNS = ["rule", "column_name", "expected_type", "actual_type"]


class ContractViolation(Exception):
    """Raised when a table does not meet its contract; carries the violations."""

    def __init__(self, violations: list[dict]):
        self.violations = violations
        lines = ", ".join(
            f"{v['rule']} {v['column_name']}" if v["column_name"] else v["rule"] for v in violations
        )
        super().__init__(f"table does not meet its contract: {lines}")


def parse_contract(text: str) -> T.StructType:
    """Parse one contract document; refuses broken ones and repeated names."""
    schema = parse_schema_json(text)
    if schema is None:
        raise ValueError("not a schema in Spark's JSON form")
    names = [f.name for f in schema.fields]
    if len(set(names)) != len(names):
        raise ValueError("contract repeats a column name")
    return schema


def load_contract(spark: SparkSession, uri: str) -> T.StructType:
    """Read a contract document (a file, or a folder holding exactly one)."""
    docs = spark.read.text(uri, wholetext=True).where(F.length(F.trim("value")) > 0).limit(2).collect()
    if len(docs) != 1:
        raise ValueError(f"expected exactly one contract document at {uri}, found {len(docs)}")
    return parse_contract(docs[0]["value"])


def registry_contract(registry: DataFrame, dataset: str, version: int) -> str:
    """The schema_json of (dataset, version) in a registry, earliest published.

    The registry is reduced with a min-by aggregate, so only one document
    reaches the driver.
    """
    row = (
        registry.where((F.col("dataset") == dataset) & (F.col("version") == version))
        .agg(F.min_by("schema_json", F.struct("published_ts", "contract_id")).alias("doc"))
        .first()
    )
    if row is None or row["doc"] is None:
        raise LookupError(f"no contract {dataset} v{version} in the registry")
    return row["doc"]


def registry_contract_row(registry: DataFrame, dataset: str, version: int) -> DataFrame:
    """One-row DataFrame (contract_id, schema_json) for (dataset, version)."""
    return (
        registry.where((F.col("dataset") == dataset) & (F.col("version") == version))
        .agg(F.min_by(F.struct("contract_id", "schema_json"), F.struct("published_ts", "contract_id")).alias("c"))
        .select("c.contract_id", "c.schema_json")
    )


def schema_violations(actual: T.StructType, expected: T.StructType) -> list[dict]:
    """Violations of one schema against another, computed on the driver."""
    got = {f["name"]: f for f in reversed(schema_fields(actual))}
    want_fields = schema_fields(expected)
    want = {f["name"] for f in want_fields}
    out = []
    for e in want_fields:
        a = got.get(e["name"])
        if a is None:
            out.append(dict(rule="missing", column_name=e["name"], expected_type=e["type_name"], actual_type=None))
        elif a["type_json"] != e["type_json"]:
            out.append(dict(rule="type", column_name=e["name"], expected_type=e["type_name"], actual_type=a["type_name"]))
    for a in schema_fields(actual):
        if a["name"] not in want:
            out.append(dict(rule="extra", column_name=a["name"], expected_type=None, actual_type=a["type_name"]))
    if len(actual.fields) != len(expected.fields):
        out.append(dict(rule="count", column_name=None, expected_type=None, actual_type=None))
    return out


def validate_schema(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Violations of ``df``'s schema against ``contract`` as a DataFrame.

    Columns: rule, column_name, expected_type, actual_type.  Empty when the
    table passes.  No row of ``df`` is read.
    """
    spark = df.sparkSession
    rows = schema_violations(df.schema, contract)
    schema = "rule string, column_name string, expected_type string, actual_type string"
    return spark.createDataFrame([tuple(r[c] for c in VIOLATION_COLUMNS) for r in rows], schema)


def require_schema(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Return ``df`` unchanged when it meets ``contract``; raise otherwise."""
    found = schema_violations(df.schema, contract)
    if found:
        raise ContractViolation(found)
    return df


def export_contract(df: DataFrame, uri: str) -> str:
    """Publish ``df``'s schema as one JSON contract document at ``uri``.

    Refuses an existing target.  Returns the document text.
    """
    doc = df.schema.json()
    write_text_document(df.sparkSession, doc, uri)
    return doc


def check_against_registry(table_fields: DataFrame, contracts: DataFrame) -> DataFrame:
    """Violations for every (table, contract) pair joined on ``dataset``.

    ``table_fields``: table_name, dataset, fields.  ``contracts``: contract_id,
    dataset, schema_json.  Unparseable contracts are skipped.
    """
    parsed = contracts.select("contract_id", "dataset", fields_from_json(F.col("schema_json")).alias("cfields"))
    parsed = parsed.where(F.col("cfields").isNotNull())
    pairs = table_fields.join(parsed, "dataset")
    return pairs.select(
        "table_name", "contract_id", F.explode(violations(F.col("fields"), F.col("cfields"))).alias("v")
    ).select("table_name", "contract_id", "v.rule", "v.column_name")


def table_fields_frame(spark: SparkSession, tables: dict[str, DataFrame], dataset: str) -> DataFrame:
    """A small frame (table_name, dataset, fields) of DataFrames' own schemas."""
    rows = [(name, dataset, json.dumps(schema_fields(df.schema))) for name, df in tables.items()]
    frame = spark.createDataFrame(rows, "table_name string, dataset string, fields_json string")
    return frame.select(
        "table_name", "dataset", F.from_json("fields_json", "array<struct<name:string,type_json:string,type_name:string>>").alias("fields")
    )


def _judged(docs: DataFrame, doc_col: str, contract: T.StructType) -> DataFrame:
    fields = fields_from_json(F.col(doc_col))
    with_fields = docs.withColumn("_fields", fields)
    v = violations(F.col("_fields"), fields_literal(contract))
    n = F.when(F.col("_fields").isNull(), F.lit(None)).otherwise(F.size(v)).cast("int")
    verdict = F.when(F.col("_fields").isNull(), "unreadable").when(F.size(v) == 0, "pass").otherwise("fail")
    return with_fields.withColumn("verdict", verdict).withColumn("n_violations", n).withColumn(
        "violations", F.when(F.col("_fields").isNotNull(), v)
    ).drop("_fields")


def footer_verdicts(
    files: DataFrame, contract: T.StructType, schema_col: str = "schema_json", per_row: bool = False
) -> DataFrame:
    """Add verdict, n_violations and violations for a footer schema column.

    verdict is 'unreadable' when the footer is null or does not parse, else
    'pass' or 'fail'; n_violations is null when unreadable.  Footers repeat
    across deliveries, so each distinct document is parsed once and the
    verdicts joined back; ``per_row`` parses row by row instead (for streams,
    which cannot join with themselves).
    """
    if per_row:
        return _judged(files, schema_col, contract)
    docs = files.select(F.col(schema_col).alias("_doc")).where(F.col("_doc").isNotNull()).distinct()
    judged = _judged(docs, "_doc", contract)
    joined = files.join(judged, files[schema_col] == judged["_doc"], "left")
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit("unreadable"))).drop("_doc")


def lint_registry(registry: DataFrame) -> DataFrame:
    """Status of every registered contract document.

    'unparseable', 'empty', 'repeated_name' or 'ok', with n_columns.
    """
    fields = fields_from_json(F.col("schema_json"))
    r = registry.withColumn("_f", fields)
    status = (
        F.when(F.col("_f").isNull(), "unparseable")
        .when(F.size("_f") == 0, "empty")
        .when(has_repeated_name(F.col("_f")), "repeated_name")
        .otherwise("ok")
    )
    n = F.when(F.col("_f").isNull(), F.lit(None)).otherwise(F.size("_f")).cast("int")
    return r.select("contract_id", "dataset", "version", status.alias("status"), n.alias("n_columns"))


def latest_contracts(registry: DataFrame) -> DataFrame:
    """The contract in force per dataset: highest valid version, then latest
    published_ts, then highest contract_id."""
    ok = lint_registry(registry).where(F.col("status") == "ok").select("contract_id")
    valid = registry.join(ok, "contract_id", "left_semi")
    best = valid.groupBy("dataset").agg(
        F.max(F.struct("version", "published_ts", "contract_id")).alias("b")
    )
    return best.select("dataset", "b.contract_id", "b.version", "b.published_ts")


def drift_between_versions(registry: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between consecutive contract versions."""
    parsed = registry.withColumn("_f", fields_from_json(F.col("schema_json")))
    parsed = parsed.where(F.col("_f").isNotNull() & ~has_repeated_name(F.col("_f")))
    one = parsed.groupBy("dataset", "version").agg(
        F.min_by("_f", F.struct("published_ts", "contract_id")).alias("fields")
    )
    w = Window.partitionBy("dataset").orderBy("version")
    pairs = one.select(
        "dataset",
        F.col("version").alias("from_version"),
        F.col("fields").alias("from_fields"),
        F.lead("version").over(w).alias("to_version"),
        F.lead("fields").over(w).alias("to_fields"),
    ).where(F.col("to_version").isNotNull())
    # For the per-version comparison, only the data type matters: compare the
    # canonical type JSON of each name on both sides.
    old = pairs.select("dataset", "from_version", "to_version", F.explode("from_fields").alias("o"))
    new = pairs.select("dataset", "from_version", "to_version", F.explode("to_fields").alias("n"))
    keys = ["dataset", "from_version", "to_version", "column_name"]
    old = old.select("dataset", "from_version", "to_version", F.col("o.name").alias("column_name"), F.col("o.type_json").alias("oj"), F.col("o.type_name").alias("from_type"))
    new = new.select("dataset", "from_version", "to_version", F.col("n.name").alias("column_name"), F.col("n.type_json").alias("nj"), F.col("n.type_name").alias("to_type"))
    both = old.join(new, keys, "full_outer")
    change = (
        F.when(F.col("oj").isNull(), "added")
        .when(F.col("nj").isNull(), "removed")
        .when(F.col("oj") != F.col("nj"), "retyped")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *keys[:3], "column_name", "change", "from_type", "to_type"
    )


def fingerprint_groups(files: DataFrame) -> DataFrame:
    """Group Parquet footers by their set of (name, type) pairs."""
    parsed = files.withColumn("_f", fields_from_json(F.col("schema_json"))).where(F.col("_f").isNotNull())
    return parsed.groupBy(signature(F.col("_f")).alias("signature")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("row_count").alias("total_rows"),
        F.min("arrived_ts").alias("first_arrived_ts"),
        F.max("arrived_ts").alias("last_arrived_ts"),
    )


def audit_file_list(spark: SparkSession, files, contract: T.StructType) -> DataFrame:
    """Verdict per Parquet file from its own footer.

    ``files`` is a list of paths or a DataFrame with a ``file_path`` column.
    Output: file_path, verdict ('pass', 'fail' or 'unreadable'), n_violations and the
    violations.  Footers are fingerprinted on executors; Spark reads the
    schema of one file per distinct fingerprint.  No row group is read.
    """
    from tablegate.session import checkpoint_root
    from tablegate.sources.footers import UNREADABLE, footer_fingerprints, shapes

    checkpoint_root(spark)
    # Stored, so that each footer is read once.
    prints = footer_fingerprints(spark, files).checkpoint()
    verdicts = []
    for fingerprint, schema in shapes(spark, prints).items():
        found = schema_violations(schema, contract)
        verdicts.append((fingerprint, "fail" if found else "pass", len(found), [tuple(v[c] for c in VIOLATION_COLUMNS) for v in found]))
    verdicts.append((UNREADABLE, "unreadable", 1, [("unreadable", None, None, None)]))
    table = spark.createDataFrame(
        verdicts,
        "fingerprint string, verdict string, n_violations int, "
        "violations array<struct<rule:string,column_name:string,expected_type:string,actual_type:string>>",
    )
    return prints.join(table, "fingerprint").select("file_path", "verdict", "n_violations", "violations")


def audit_files(spark: SparkSession, folder: str, contract: T.StructType) -> DataFrame:
    """Verdict per Parquet file of ``folder`` from its own footer; pass the
    passing paths to ``spark.read.parquet`` to read only those files."""
    from tablegate.sources.footers import list_data_files

    return audit_file_list(spark, list_data_files(spark, folder), contract)


def passing_files(audit: DataFrame) -> list[str]:
    """Paths of the files that passed, ready for ``spark.read.parquet``."""
    from tablegate.session import readable_path

    return [readable_path(r["file_path"]) for r in audit.where(F.col("verdict") == "pass").select("file_path").collect()]
