"""Single-step jobs over the ``user_records`` landing batch.

Each wraps one operator: scan, write, capped write, rename, tag, key filter,
parameterised SQL, whole-row dedup and its reports, and latest row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators.columns import MODIFIED_TAG, rename_column, tag_column
from tablegate.operators.dedup import distinct_rows, duplicate_row_report, latest_per_key, near_duplicate_groups
from tablegate.operators.filters import filter_id_threshold, sql_view
from tablegate.session import new_work_dir
from tablegate.sources.files import read_landing_table, read_table
from tablegate.sources.sinks import write_table

# Default inclusive id bound for cutting a smaller test extract.
DEFAULT_ID_BOUND = 50000
# Default cap on data files for a capped write.
DEFAULT_FILE_CAP = 2


def scan_user_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Parquet landing batch as stored: every row, stored schema."""
    return read_table(spark, f"{data_dir}/user_records.parquet", "parquet")


def write_user_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch to a new location and read it back."""
    target = new_work_dir(spark, "written") + "/user_records"
    write_table(read_landing_table(spark, data_dir, "user_records"), target)
    return spark.read.parquet(target)


def written_files_report(spark: SparkSession, target: str) -> DataFrame:
    """n_files (data files listed by Spark's file index) and n_rows read back."""
    back = spark.read.parquet(target)
    n_files = len(back.inputFiles())
    return back.agg(F.lit(n_files).cast("bigint").alias("n_files"), F.count(F.lit(1)).alias("n_rows"))


def cap_output_files(spark: SparkSession, data_dir: str, max_files: int = DEFAULT_FILE_CAP) -> DataFrame:
    """Write the batch with at most ``max_files`` data files; report files and rows."""
    target = new_work_dir(spark, "capped") + "/user_records"
    write_table(read_landing_table(spark, data_dir, "user_records"), target, max_files=max_files)
    return written_files_report(spark, target)


def rename_card_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename cc to cc_mod, keeping position, type and values."""
    return rename_column(read_landing_table(spark, data_dir, "user_records"), "cc", "cc_mod")


def tag_modified_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename cc to cc_mod and set its metadata to exactly the modified tag."""
    renamed = rename_card_column(spark, data_dir)
    return tag_column(renamed, "cc_mod", MODIFIED_TAG, replace=True)


def filter_ids_up_to(spark: SparkSession, data_dir: str, bound=DEFAULT_ID_BOUND) -> DataFrame:
    """Rows with a non-null id at most ``bound`` (inclusive), repeats kept."""
    return filter_id_threshold(read_landing_table(spark, data_dir, "user_records"), bound, "id")


def query_named_view(spark: SparkSession, data_dir: str, view_name: str = "user_records_view", bound=DEFAULT_ID_BOUND) -> DataFrame:
    """A parameterised SELECT over the batch registered under ``view_name``."""
    df = read_landing_table(spark, data_dir, "user_records")
    return sql_view(spark, df, view_name, f"SELECT * FROM {view_name} WHERE id <= :bound", bound=bound)


def distinct_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch without rows that repeat another row in every column."""
    return distinct_rows(read_landing_table(spark, data_dir, "user_records"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated row of the batch with its number of copies."""
    return duplicate_row_report(read_landing_table(spark, data_dir, "user_records"))


def dedup_by_id_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-null id: its latest registration."""
    return latest_per_key(read_landing_table(spark, data_dir, "user_records"), "id", "registration_dttm")


def near_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct rows that differ only in case or edge white space."""
    return near_duplicate_groups(read_landing_table(spark, data_dir, "user_records"))


# DuckDB statements over the landing tables (registered as views under their
# names) that state what the jobs above return; the tests compare with them.
USER_COLUMNS_SQL = (
    "registration_dttm, id, first_name, last_name, email, gender, ip_address, "
    "cc, country, birthdate, salary, title, comments"
)
ALL_USER_ROWS_SQL = "SELECT * FROM user_records"
RENAMED_CARD_COLUMN_SQL = (
    "SELECT registration_dttm, id, first_name, last_name, email, gender, ip_address, "
    "cc AS cc_mod, country, birthdate, salary, title, comments FROM user_records"
)
IDS_UP_TO_BOUND_SQL = "SELECT * FROM user_records WHERE id <= 50000"
DISTINCT_USER_ROWS_SQL = "SELECT DISTINCT * FROM user_records"
DUPLICATE_ROWS_SQL = (
    f"SELECT {USER_COLUMNS_SQL}, count(*) AS copies FROM user_records "
    f"GROUP BY ALL HAVING count(*) > 1"
)
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM user_records),
n AS (
  SELECT registration_dttm, id,
         lower(regexp_replace(first_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS first_name,
         lower(regexp_replace(last_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS last_name,
         lower(regexp_replace(email, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS email,
         lower(regexp_replace(gender, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS gender,
         lower(regexp_replace(ip_address, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS ip_address,
         lower(regexp_replace(cc, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS cc,
         lower(regexp_replace(country, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS country,
         lower(regexp_replace(birthdate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS birthdate,
         salary,
         lower(regexp_replace(title, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS title,
         lower(regexp_replace(comments, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS comments
  FROM d)
SELECT id, registration_dttm, count(*) AS variants FROM n
GROUP BY registration_dttm, id, first_name, last_name, email, gender, ip_address, cc, country,
         birthdate, salary, title, comments
HAVING count(*) >= 2
"""
