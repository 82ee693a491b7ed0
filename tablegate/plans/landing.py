"""Jobs over the landing-file manifest: routing, volume, re-deliveries, lateness.

A row is a re-delivery when another row has the same path and an earlier
(arrived_ts, file_id).  The first delivery per path is found with a min-by
aggregate and joined back, which stays balanced even when one path is
delivered very often (adaptive execution splits a skewed join side).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.exports import materialized_parse, parse_csv_lines, parse_export_lines, parse_json_lines
from tablegate.operators.contracts import footer_verdicts, require_schema
from tablegate.functions.time import utc_date
from tablegate.plans.curate import contract_v1, curate
from tablegate.plans.exports import accepted_rows, quarantined
from tablegate.session import checkpoint_root
from tablegate.sources.files import read_landing_table
from tablegate.sources.sinks import write_table

# Declared formats the curation job accepts, compared exactly.
SUPPORTED_FORMATS = ["parquet", "csv", "json"]
#: Ids of accepted files in one broadcast, about 100 MB.
FILES_AT_ONCE = 5_000_000
ROUTING_COLUMNS = ["file_id", "path", "file_format"]


def mark_redeliveries(files: DataFrame) -> DataFrame:
    """Add ``redelivered``: true when an earlier delivery of the same path exists."""
    first = files.groupBy("path").agg(F.min(F.struct("arrived_ts", "file_id")).alias("_first"))
    joined = files.join(first, "path")
    is_first = (F.col("_first.arrived_ts") == F.col("arrived_ts")) & (F.col("_first.file_id") == F.col("file_id"))
    return joined.withColumn("redelivered", ~is_first).drop("_first")


def routing_decision() -> list[F.Column]:
    """action, n_violations and violations of a manifest row with its footer verdict."""
    action = (
        F.when(F.col("redelivered"), "redelivered")
        .when(~F.col("file_format").isin(SUPPORTED_FORMATS), "unsupported")
        .when(F.col("file_format") != "parquet", "curate")
        .when(F.col("verdict") == "pass", "curate")
        .otherwise("quarantine")
    )
    judged = ~F.col("redelivered") & (F.col("file_format") == "parquet")
    return [
        action.alias("action"),
        F.when(judged, F.col("n_violations")).cast("int").alias("n_violations"),
        F.when(judged, F.col("violations")).alias("violations"),
    ]


def route_files(files: DataFrame, contract: T.StructType) -> DataFrame:
    """Decide per file: redelivered, unsupported, curate or quarantine (with violations)."""
    return footer_verdicts(mark_redeliveries(files), contract).select(*ROUTING_COLUMNS, *routing_decision())


def quarantined_violations(routed: DataFrame) -> DataFrame:
    """One row per violation of each file that was routed to quarantine."""
    failing = routed.where(F.col("action") == "quarantine")
    return failing.select("file_id", "path", F.explode("violations").alias("v")).select(
        "file_id", "path", "v.rule", "v.column_name", "v.expected_type", "v.actual_type"
    )


def curate_routed_files(routed: DataFrame, contract: T.StructType, root: str, target: str) -> DataFrame:
    """Curate the files routed to 'curate' into one new table ``target``, whose rows are returned.

    Paths are taken below ``root``.  Text exports have a header line (CSV) or one
    object a line (JSON); their malformed lines are left out here and listed by the
    export jobs.  The Parquet files pass the contract check once more.
    """
    spark = routed.sparkSession
    paths: dict[str, list[str]] = {}
    for row in routed.where(F.col("action") == "curate").select("file_format", "path").toLocalIterator():
        paths.setdefault(row["file_format"], []).append(f"{root.rstrip('/')}/{row['path']}")
    rows = spark.createDataFrame([], contract)
    if "parquet" in paths:
        rows = rows.unionByName(require_schema(spark.read.parquet(*paths["parquet"]), contract))
    for fmt, parse in (("csv", parse_csv_lines), ("json", parse_json_lines)):
        if fmt in paths:
            lines = spark.read.text(paths[fmt]).select(F.lit(fmt).alias("file_format"), F.col("value").alias("line"))
            rows = rows.unionByName(materialized_parse(parse(lines)).where(F.col("status") == "row").select(*contract.names))
    return curate(spark, rows, contract, target)


def accepted_files(zone: str, accepted: DataFrame, contract: T.StructType) -> DataFrame:
    """The rows of the accepted deliveries (file_id) of a zone that has a folder ``file_id=...`` for each.

    The scan opens only these folders: their ids reach it while it runs, in broadcasts of
    ``FILES_AT_ONCE`` ids at most, and no list of files passes through this process.
    """
    spark = accepted.sparkSession
    checkpoint_root(spark)
    parts = max(1, -(-accepted.count() // FILES_AT_ONCE))
    accepted = accepted.select("file_id", F.pmod(F.xxhash64("file_id"), F.lit(parts)).alias("part")).checkpoint()
    stored = spark.read.schema(T.StructType([*contract.fields, accepted.schema["file_id"]])).parquet(zone)
    scans = [stored.join(F.broadcast(accepted.where(F.col("part") == part)), "file_id").select(*contract.names) for part in range(parts)]
    return reduce(DataFrame.unionByName, scans)


def curate_zone(files: DataFrame, zone: str, lines: DataFrame, contract: T.StructType, work: str) -> DataFrame:
    """Decide every delivered file of a landing zone, then curate what passes into one new table.

    ``files`` is the manifest, ``zone`` the folder of the Parquet deliveries (``file_id=...``), and ``lines`` the
    lines of the text exports.  Below ``work``, which must be new, go the tables ``curated`` (returned), ``quarantined_files`` (one row per
    violation; a footer that can't be parsed has one row with rule 'unreadable'), ``skipped_files`` (re-deliveries and
    unsupported formats) and ``quarantined_lines``.  Decisions are complete before any row is read.
    """
    spark = files.sparkSession
    write_table(route_files(files, contract), f"{work}/decisions")
    routed = spark.read.parquet(f"{work}/decisions")
    unreadable = routed.where("action = 'quarantine' and violations is null").select("file_id", "path", F.lit("unreadable").alias("rule"))
    write_table(quarantined_violations(routed).unionByName(unreadable, allowMissingColumns=True), f"{work}/quarantined_files")
    write_table(routed.where(F.col("action").isin("redelivered", "unsupported")).select("file_id", "path", "action"), f"{work}/skipped_files")
    parsed = materialized_parse(parse_export_lines(lines))
    write_table(quarantined(parsed), f"{work}/quarantined_lines")
    accepted = routed.where((F.col("action") == "curate") & (F.col("file_format") == "parquet")).select("file_id")
    rows = accepted_files(zone, accepted, contract).unionByName(accepted_rows(parsed))
    return curate(spark, rows, contract, f"{work}/curated")


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: redelivered, unsupported, curate or quarantine (with violations)."""
    files = read_landing_table(spark, data_dir, "landing_files")
    return route_files(files, contract_v1(spark, data_dir)).drop("file_format", "violations")


def landing_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of each Parquet delivery that the router quarantines:
    file_id, path, rule, column_name, expected_type and actual_type."""
    files = read_landing_table(spark, data_dir, "landing_files")
    return quarantined_violations(route_files(files, contract_v1(spark, data_dir)))


def landing_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes, Parquet rows and re-deliveries per dataset and UTC arrival date."""
    files = mark_redeliveries(read_landing_table(spark, data_dir, "landing_files"))
    return files.groupBy("dataset", utc_date(F.col("arrived_ts")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.sum("row_count").alias("parquet_rows"),
        F.count_if("redelivered").alias("redeliveries"),
    )


def detect_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths delivered more than once, with their first delivery."""
    files = read_landing_table(spark, data_dir, "landing_files")
    per_path = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("arrived_ts", "file_id")).alias("_first"),
        F.max("arrived_ts").alias("last_arrived_ts"),
    )
    return per_path.where(F.col("deliveries") > 1).select(
        "path",
        "deliveries",
        F.col("_first.file_id").alias("first_file_id"),
        F.col("_first.arrived_ts").alias("first_arrived_ts"),
        "last_arrived_ts",
    )


def path_date(path: F.Column) -> F.Column:
    """The YYYY/MM/DD date right after the dataset folder; null when invalid."""
    pattern = r"^landing/[^/]+/(\d{4})/(\d{2})/(\d{2})/"
    text = F.concat_ws(
        "-", *[F.regexp_extract(path, pattern, i) for i in (1, 2, 3)]
    )
    return F.when(path.rlike(pattern), F.try_to_date(text, "yyyy-MM-dd"))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed more than a day after the date in their path."""
    files = read_landing_table(spark, data_dir, "landing_files")
    dated = files.select(
        "file_id",
        "path",
        path_date(F.col("path")).alias("path_date"),
        "arrived_ts",
    ).withColumn("days_late", F.datediff(utc_date(F.col("arrived_ts")), F.col("path_date")).cast("int"))
    return dated.where(F.col("path_date").isNotNull() & (F.col("days_late") > 1))


# DuckDB statements over the manifest that state what the jobs return.
LANDING_DAILY_VOLUME_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_ts, file_id) > 1 AS redelivered
  FROM landing_files)
SELECT dataset, CAST(timezone('UTC', arrived_ts) AS DATE) AS arrival_date,
       count(*) AS files, sum(size_bytes) AS bytes, sum(row_count) AS parquet_rows,
       count(*) FILTER (WHERE redelivered) AS redeliveries
FROM f GROUP BY ALL
"""
REDELIVERED_PATHS_SQL = """
SELECT path, count(*) AS deliveries, arg_min(file_id, (arrived_ts, file_id)) AS first_file_id,
       min(arrived_ts) AS first_arrived_ts, max(arrived_ts) AS last_arrived_ts
FROM landing_files GROUP BY path HAVING count(*) > 1
"""
LATE_FILES_SQL = """
WITH d AS (
  SELECT file_id, path, arrived_ts,
         CAST(try_strptime(regexp_extract(path, '^landing/[^/]+/(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d') AS DATE) AS path_date
  FROM landing_files)
SELECT file_id, path, path_date, arrived_ts,
       CAST(date_diff('day', path_date, CAST(timezone('UTC', arrived_ts) AS DATE)) AS INTEGER) AS days_late
FROM d WHERE path_date IS NOT NULL AND date_diff('day', path_date, CAST(timezone('UTC', arrived_ts) AS DATE)) > 1
"""
