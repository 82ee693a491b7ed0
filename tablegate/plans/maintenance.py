"""Jobs that maintain curated tables: conform, append, upsert, backfill,
partitioned writes, compaction, snapshot diffs and multi-source curation."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.exports import materialized_parse, parse_export_lines
from tablegate.functions.time import utc_date, utc_month
from tablegate.operators.columns import MODIFIED_TAG, rename_column, tag_column
from tablegate.operators.conform import cast_losses, conform_drifted
from tablegate.operators.contracts import load_contract, require_schema
from tablegate.operators.dedup import latest_per_key
from tablegate.operators.deliveries import deliver
from tablegate.operators.extension import extended, widened
from tablegate.operators.merge import append_new_rows, snapshot_diff, upsert_latest
from tablegate.plans.curate import contract_v1, curate, curate_frame, curate_user_batch
from tablegate.plans.exports import accepted_rows, quarantined
from tablegate.session import new_work_dir, path_exists, rename_path
from tablegate.sources.files import read_landing_table
from tablegate.sources.sinks import cap_partitions, write_by_key, write_table, write_text_document

# Month recomputed by the backfill job unless another is given.
DEFAULT_BACKFILL_MONTH = "2025-03"
# File cap of the compaction job.
DEFAULT_COMPACT_FILES = 4


def conformed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_records_drift mapped onto contract v1 and checked against it."""
    drift = read_landing_table(spark, data_dir, "user_records_drift")
    return require_schema(conform_drifted(drift), contract_v1(spark, data_dir))


def conform_drifted_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift batch renamed, cast and trimmed to contract v1's 13 columns."""
    return conformed_drift(spark, data_dir)


def conform_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many drift values became null when conformed, per column."""
    return cast_losses(read_landing_table(spark, data_dir, "user_records_drift"))


def _tagged(df: DataFrame) -> DataFrame:
    return tag_column(rename_column(df, "cc", "cc_mod"), "cc_mod", MODIFIED_TAG)


def incremental_curate_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the conformed drift batch to the curated table, new rows only.

    The append runs twice; the second run must add nothing.
    """
    target = curate_user_batch(spark, data_dir).inputFiles()[0].rsplit("/", 1)[0]
    batch = curate_frame(conformed_drift(spark, data_dir), contract_v1(spark, data_dir))
    append_new_rows(batch, target)
    again = append_new_rows(batch, target)
    if again:
        raise AssertionError(f"a repeated append added {again} rows")
    return spark.read.parquet(target)


def append_batch(batch: DataFrame, contract: T.StructType, target: str, stored: T.StructType) -> int:
    """Curate a batch under the contract of its own shape and append the rows that ``target`` lacks.

    ``stored`` is the table's schema; columns that the batch lacks become null.  Returns the number of rows added.
    """
    return append_new_rows(widened(curate_frame(batch, contract), stored), target, schema=stored)


def extend_curated_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table after taking in the drift batch with its new phone column.

    Contract v1 with the phone added is published as a contract of its own, which the batch must meet.
    Files written before stay as they are, and their rows have no phone.
    """
    work, contract = new_work_dir(spark, "extended"), contract_v1(spark, data_dir)
    curated = curate(spark, f"{data_dir}/user_records.parquet", contract, f"{work}/curated")
    phone = T.StructField("phone", T.StringType())
    write_text_document(spark, extended(contract, phone).json(), f"{work}/contract")
    batch = conform_drifted(read_landing_table(spark, data_dir, "user_records_drift"), keep=("phone",))
    stored = extended(curated.schema, phone)
    append_batch(batch, load_contract(spark, f"{work}/contract"), f"{work}/curated", stored)
    return spark.read.schema(stored).parquet(f"{work}/curated")


def deliver_batch(batch: DataFrame, contract: T.StructType, table: str, delivery: str) -> None:
    """Curate a named delivery into a table from which it can be withdrawn again."""
    deliver(_tagged(require_schema(batch, contract)), table, delivery)


def upsert_latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed curated table (latest row per id) after merging the drift batch.

    The table is first built from user_records, then merged with the
    conformed drift batch into a new snapshot; merging again changes nothing.
    Both snapshots are stored by id, so the merge shuffles only the batch.
    """
    contract = contract_v1(spark, data_dir)
    users = require_schema(read_landing_table(spark, data_dir, "user_records"), contract)
    work = new_work_dir(spark, "keyed")
    stored = write_by_key(latest_per_key(_tagged(users), "id", "registration_dttm"), f"{work}/v1", "id")
    batch = _tagged(conformed_drift(spark, data_dir))
    return write_by_key(upsert_latest(stored, batch), f"{work}/v2", "id")


def backfill_month(curated: DataFrame, target: str, month: str) -> None:
    """Replace only partition ``month`` of a table partitioned by
    registration_month with ``curated``'s rows of that month.

    The month is written to a hidden staging folder; the old partition folder
    is then moved aside to a hidden sibling (kept, never deleted, and skipped
    by readers) and the new one renamed into place.  A rerun with the same
    rows gives the same table.
    """
    spark = curated.sparkSession
    tag = uuid.uuid4().hex[:12]
    part = f"{target.rstrip('/')}/registration_month={month}"
    staged = f"{target.rstrip('/')}/.registration_month={month}.staging-{tag}"
    year, number = map(int, month.split("-"))
    first, after = (
        F.timestamp_seconds(F.lit(int(datetime(y, m, 1, tzinfo=timezone.utc).timestamp())))
        for y, m in ((year, number), (year + number // 12, number % 12 + 1))
    )
    # A range on the column itself reaches the scan.
    rows = curated.where((F.col("registration_dttm") >= first) & (F.col("registration_dttm") < after))
    rows.write.parquet(staged)
    if path_exists(spark, part) and not rename_path(spark, part, f"{target.rstrip('/')}/.registration_month={month}.replaced-{tag}"):
        raise RuntimeError(f"could not move {part} aside")
    if not rename_path(spark, staged, part):
        raise RuntimeError(f"could not move the backfilled month into {part}")


def backfill_by_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_BACKFILL_MONTH) -> DataFrame:
    """Build the month-partitioned curated target, then backfill one month twice."""
    contract = contract_v1(spark, data_dir)
    users = read_landing_table(spark, data_dir, "user_records")
    curated = curate_frame(users, contract)
    target = new_work_dir(spark, "by-month") + "/curated"
    write_table(
        curated.withColumn("registration_month", utc_month(F.col("registration_dttm"))).hint("rebalance", "registration_month"),
        target,
        partition_by=["registration_month"],
    )
    backfill_month(curated, target, month)
    backfill_month(curated, target, month)
    back = spark.read.parquet(target)
    return back.withColumn("registration_month", F.col("registration_month").cast("string"))


def write_by_day(curated: DataFrame, target: str) -> str:
    """Write curated rows partitioned by UTC registration date.

    A rebalance on the date lets adaptive execution split a very large day
    over several writers while keeping files per day few.
    """
    dated = curated.withColumn("registration_date", utc_date(F.col("registration_dttm")))
    return write_table(dated.hint("rebalance", "registration_date"), target, partition_by=["registration_date"])


def write_curated_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows written with one folder per UTC registration date, read back."""
    curated = curate_frame(read_landing_table(spark, data_dir, "user_records"), contract_v1(spark, data_dir))
    target = new_work_dir(spark, "by-day") + "/curated"
    write_by_day(curated, target)
    return spark.read.parquet(target)


def compact(spark: SparkSession, source: str, target: str, max_files: int = DEFAULT_COMPACT_FILES) -> DataFrame:
    """Rewrite the Parquet folder ``source`` into at most ``max_files`` files
    at a new location; the source is only read.  Scan partitions are merged
    without a shuffle."""
    df = spark.read.parquet(source)
    write_table(cap_partitions(df, max_files), target)
    return spark.read.parquet(target)


def curated_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added and removed between the curated batch and the keyed table."""
    old = curate_user_batch(spark, data_dir)
    new = upsert_latest_per_id(spark, data_dir)
    return snapshot_diff(old, new, "id")


def curate_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One curated table from the Parquet batch, the conformed drift batch and
    the accepted CSV and JSON export rows; each source is checked first."""
    contract = contract_v1(spark, data_dir)
    lines = materialized_parse(parse_export_lines(read_landing_table(spark, data_dir, "raw_lines")))
    sources = [
        read_landing_table(spark, data_dir, "user_records"),
        conformed_drift(spark, data_dir),
        accepted_rows(lines.where(F.col("file_format") == "csv")),
        accepted_rows(lines.where(F.col("file_format") == "json")),
    ]
    checked = [require_schema(s, contract) for s in sources]
    union = checked[0]
    for s in checked[1:]:
        union = union.unionByName(s)
    curated = curate_frame(union, contract)
    work = new_work_dir(spark, "all-sources")
    write_table(quarantined(lines), f"{work}/quarantine")
    write_table(curated, f"{work}/curated")
    return spark.read.parquet(f"{work}/curated")


# DuckDB statements over the landing tables that state what the jobs return.
CONFORMED_DRIFT_SQL = """
SELECT registration_dttm,
       CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN CAST(id AS INTEGER) END AS id,
       first_name, last_name, email, gender, ip_address, cc_number AS cc, country,
       strftime(birthdate, '%-m/%-d/%Y') AS birthdate,
       TRY_CAST(nullif(trim(replace(salary, ',', '')), '') AS DOUBLE) AS salary,
       title, comments
FROM user_records_drift
"""
_CURATED_COLUMNS = (
    "registration_dttm, id, first_name, last_name, email, gender, ip_address, cc AS cc_mod, "
    "country, birthdate, salary, title, comments"
)
APPENDED_ROWS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_CURATED_COLUMNS} FROM user_records
  UNION ALL
  SELECT {_CURATED_COLUMNS} FROM ({CONFORMED_DRIFT_SQL}))
"""
EXTENDED_ROWS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_CURATED_COLUMNS}, CAST(NULL AS VARCHAR) AS phone FROM user_records
  UNION ALL
  SELECT {_CURATED_COLUMNS}, phone
  FROM ({CONFORMED_DRIFT_SQL.replace("title, comments", "title, comments, phone")}))
"""
MONTH_PARTITIONED_ROWS_SQL = f"""
SELECT DISTINCT {_CURATED_COLUMNS}, strftime(timezone('UTC', registration_dttm), '%Y-%m') AS registration_month
FROM user_records
"""
DAY_PARTITIONED_ROWS_SQL = f"""
SELECT DISTINCT {_CURATED_COLUMNS}, CAST(timezone('UTC', registration_dttm) AS DATE) AS registration_date
FROM user_records
"""
