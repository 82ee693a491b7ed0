"""The curation job: gate on a contract, rename and tag, dedup, write Parquet.

    read -> validate against contract -> rename cc to cc_mod -> tag cc_mod
         -> whole-row distinct -> write Parquet (refusing an existing target)

The contract check looks at the schema only and runs before anything is
written; on failure the job raises ``ContractViolation`` carrying every
violation and writes nothing.  The row plan is one scan, one partial and final
hash aggregate around a single exchange, and the write.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.operators.columns import MODIFIED_TAG, rename_column, tag_column
from tablegate.operators.contracts import (
    ContractViolation,
    load_contract,
    parse_contract,
    registry_contract,
    require_schema,
    schema_violations,
)
from tablegate.operators.dedup import distinct_rows
from tablegate.session import new_work_dir
from tablegate.sources.files import read_landing_table, read_table
from tablegate.sources.sinks import write_table, write_text_document

OLD_NAME = "cc"
NEW_NAME = "cc_mod"

# Default positional arguments of the command-line job: input file, contract
# document and output location, relative to the input, config and output roots.
DEFAULT_INPUT = "userdata1.parquet"
DEFAULT_CONTRACT = "expected_schema.json"
DEFAULT_OUTPUT = "out_userdata1.parquet"


def curate_frame(df: DataFrame, contract: T.StructType, old: str = OLD_NAME, new: str = NEW_NAME) -> DataFrame:
    """Validate, rename, tag and dedup; lazy, nothing is written."""
    require_schema(df, contract)
    renamed = rename_column(df, old, new)
    tagged = tag_column(renamed, new, MODIFIED_TAG, replace=True)
    return distinct_rows(tagged)


def curate(
    spark: SparkSession,
    source: str | DataFrame,
    contract: T.StructType | str,
    target: str,
    old: str = OLD_NAME,
    new: str = NEW_NAME,
    max_files: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the curation job and return the target read back.

    ``source`` is a location (read with ``fmt``) or a DataFrame; ``contract``
    a StructType or the location of a contract document.
    """
    df = read_table(spark, source, fmt) if isinstance(source, str) else source
    schema = contract if isinstance(contract, T.StructType) else load_contract(spark, contract)
    curated = curate_frame(df, schema, old, new)
    # The dedup keeps its parallelism; only the write is capped.
    write_table(curated.repartition(max_files) if max_files else curated, target, max_files=max_files)
    return spark.read.parquet(target)


def contract_v1(spark: SparkSession, data_dir: str) -> T.StructType:
    """The userdata v1 landing contract from the registry (earliest publication)."""
    registry = read_landing_table(spark, data_dir, "schema_contracts")
    return parse_contract(registry_contract(registry, "userdata", 1))


def run_cli(
    spark: SparkSession,
    args: list[str],
    input_root: str = "",
    config_root: str = "",
    output_root: str = "",
) -> DataFrame:
    """The command-line job: up to three positional arguments (input,
    contract, output) with defaults; further arguments are ignored."""
    names = list(args[:3]) + [DEFAULT_INPUT, DEFAULT_CONTRACT, DEFAULT_OUTPUT][len(args[:3]):]

    def under(root: str, name: str) -> str:
        return f"{root.rstrip('/')}/{name}" if root else name

    source = under(input_root, names[0])
    contract = under(config_root, names[1])
    target = under(output_root, names[2])
    return curate(spark, source, contract, target, max_files=None)


def main(argv: list[str] | None = None) -> int:
    """Entry point: ``python -m tablegate.plans.curate [input] [contract] [output]``.

    Roots come from the session settings ``spark.tablegate.inputRoot``,
    ``spark.tablegate.configRoot`` and ``spark.tablegate.outputRoot``.
    """
    spark = SparkSession.builder.getOrCreate()
    argv = sys.argv[1:] if argv is None else argv
    roots = [spark.conf.get(f"spark.tablegate.{k}Root", "") for k in ("input", "config", "output")]
    try:
        out = run_cli(spark, argv, *roots)
    except ContractViolation as err:
        for v in err.violations:
            print(f"violation: {v['rule']} {v['column_name'] or ''}", file=sys.stderr)
        return 1
    print(f"curated {out.count()} rows")
    return 0


# --- jobs over the landing tables -------------------------------------------------


def curate_user_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate ``user_records`` under contract userdata v1 into a new location."""
    contract = contract_v1(spark, data_dir)
    target = new_work_dir(spark, "curated") + "/user_records"
    return curate(spark, f"{data_dir}/user_records.parquet", contract, target)


def curate_rejects_drifted_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curation gate on ``user_records_drift``: every violation, no output.

    The job is run for real; it must end in ``ContractViolation`` and leave
    its target absent.  The violations are returned as a table.
    """
    contract = contract_v1(spark, data_dir)
    target = new_work_dir(spark, "curated") + "/user_records_drift"
    try:
        curate(spark, f"{data_dir}/user_records_drift.parquet", contract, target)
    except ContractViolation as err:
        found = err.violations
    else:
        raise AssertionError("the drifted batch unexpectedly passed contract v1")
    schema = "rule string, column_name string, expected_type string, actual_type string"
    return spark.createDataFrame(
        [(v["rule"], v["column_name"], v["expected_type"], v["actual_type"]) for v in found], schema
    )


def curate_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the command-line job with contract v1 published on storage.

    The contract document is published once under the config root; the input
    root is ``data_dir`` and the input name ``user_records.parquet``.
    """
    work = new_work_dir(spark, "cli")
    registry = read_landing_table(spark, data_dir, "schema_contracts")
    write_text_document(spark, registry_contract(registry, "userdata", 1), f"{work}/config/{DEFAULT_CONTRACT}")
    return run_cli(
        spark,
        ["user_records.parquet"],
        input_root=data_dir,
        config_root=f"{work}/config",
        output_root=f"{work}/out",
    )


def curation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row run report: verdict, violations, rows in/out, duplicates, null ids.

    All counts come from one aggregation over the batch; rows_out counts
    distinct whole rows with the same equality as the dedup step.
    """
    contract = contract_v1(spark, data_dir)
    df = read_landing_table(spark, data_dir, "user_records")
    found = schema_violations(df.schema, contract)
    verdict = "fail" if found else "pass"
    rows_out = (
        F.count_distinct(F.struct(*[F.col("`" + c + "`") for c in df.columns]))
        if not found
        else F.lit(0)
    )
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        rows_out.cast("bigint").alias("rows_out"),
        F.count_if(F.col("id").isNull()).alias("null_id_rows"),
    ).select(
        F.lit(verdict).alias("verdict"),
        F.lit(len(found)).cast("int").alias("n_violations"),
        "rows_in",
        "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"),
        "null_id_rows",
    )


if __name__ == "__main__":
    sys.exit(main())


# DuckDB statements over the landing tables that state the curated rows and
# the run report; the tests compare the jobs with them.
CURATED_USER_ROWS_SQL = (
    "SELECT DISTINCT registration_dttm, id, first_name, last_name, email, gender, ip_address, "
    "cc AS cc_mod, country, birthdate, salary, title, comments FROM user_records"
)
CURATION_SUMMARY_SQL = """
SELECT 'pass' AS verdict, 0 AS n_violations, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM user_records)) AS rows_out,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_records)) AS duplicates_removed,
       count(*) FILTER (WHERE id IS NULL) AS null_id_rows
FROM user_records
"""
