"""Jobs over the text exports held in ``raw_lines`` (one row per physical line).

Lines are typed by the rules in ``tablegate.functions.exports``; rejected
lines go to a quarantine table with their file, line number and reason, and
accepted rows are checked against contract v1 and curated like the Parquet
batch.  Parsing is per line, so files of any size split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.functions.exports import USER_COLUMNS, materialized_parse, parse_csv_lines, parse_export_lines, parse_json_lines
from tablegate.operators.columns import MODIFIED_TAG, rename_column, tag_column
from tablegate.operators.merge import append_new_rows
from tablegate.plans.curate import contract_v1, curate_frame
from tablegate.session import new_work_dir
from tablegate.sources.files import read_landing_table
from tablegate.sources.sinks import write_table

QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "reason"]


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "row").select(*USER_COLUMNS)


def curate_exports(spark: SparkSession, parsed: DataFrame, data_dir: str, label: str) -> DataFrame:
    """Write quarantine and curated rows of parsed export lines; return the curated rows.

    The typed rows are checked against contract v1 before anything is written.
    """
    contract = contract_v1(spark, data_dir)
    parsed = materialized_parse(parsed)
    curated = curate_frame(accepted_rows(parsed), contract)
    work = new_work_dir(spark, label)
    write_table(quarantined(parsed), f"{work}/quarantine")
    write_table(curated, f"{work}/curated")
    return spark.read.parquet(f"{work}/curated")


def _lines(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    lines = read_landing_table(spark, data_dir, "raw_lines")
    return lines if fmt is None else lines.where(F.col("file_format") == fmt)


def curate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the CSV export lines; quarantined lines are written aside."""
    return curate_exports(spark, parse_csv_lines(_lines(spark, data_dir, "csv")), data_dir, "csv-exports")


def curate_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the JSON Lines export lines; quarantined lines are written aside."""
    return curate_exports(spark, parse_json_lines(_lines(spark, data_dir, "json")), data_dir, "json-exports")


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line that cannot become a contract row, with its reason."""
    return quarantined(materialized_parse(parse_export_lines(_lines(spark, data_dir))))


def recover_lines(lines: DataFrame, quarantine: DataFrame, contract: StructType, target: str, left: str) -> DataFrame:
    """Mend quarantined lines and add those that then keep every rule to the curated table at ``target``.

    ``lines`` holds the raw lines, ``quarantine`` those set aside (``QUARANTINE_COLUMNS``).  Lines that stay in
    quarantine are written to ``left`` with their reason.  Rows that the table holds already are not
    added again.  Returns line_id and the curated columns of every recovered line.
    """
    broken = lines.join(quarantine.select("line_id"), "line_id", "left_semi")
    mended = materialized_parse(parse_export_lines(broken, mend=True)).where(F.col("status") == "row")
    write_table(quarantine.join(mended.select("line_id"), "line_id", "left_anti").select(*QUARANTINE_COLUMNS), left)
    append_new_rows(curate_frame(mended.select(*USER_COLUMNS), contract), target)
    return tag_column(rename_column(mended.select("line_id", *USER_COLUMNS), "cc", "cc_mod"), "cc_mod", MODIFIED_TAG)


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all export lines, then recover from quarantine what can be mended; the recovered lines."""
    contract, lines, work = contract_v1(spark, data_dir), _lines(spark, data_dir), new_work_dir(spark, "recovered-lines")
    parsed = materialized_parse(parse_export_lines(lines))
    write_table(curate_frame(accepted_rows(parsed), contract), f"{work}/curated")
    return recover_lines(lines, quarantined(parsed), contract, f"{work}/curated", f"{work}/quarantine")


def file_quality(parsed: DataFrame) -> DataFrame:
    """Per export file: lines, blank, header, accepted and quarantined counts."""
    s = F.col("status")
    return parsed.groupBy("file_name", "file_format").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(s == "blank").alias("blank_lines"),
        F.count_if(s == "header").alias("header_lines"),
        F.count_if(s == "row").alias("accepted"),
        F.count_if(s == "quarantine").alias("quarantined"),
    )


def export_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, blank, header, accepted and quarantined counts."""
    return file_quality(parse_export_lines(_lines(spark, data_dir)))
