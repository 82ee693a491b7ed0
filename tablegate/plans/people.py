"""Jobs that serve the people behind the records: their history, one record each, erasure and masking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.time import utc_instant
from tablegate.functions.tokens import read_key, tokenised
from tablegate.operators.asof import attach_state
from tablegate.operators.columns import MODIFIED_TAG, rename_column, tag_column
from tablegate.operators.history import merge_versions
from tablegate.plans.analytics import link_identities
from tablegate.plans.curate import curate_user_batch
from tablegate.plans.maintenance import conformed_drift
from tablegate.session import new_work_dir
from tablegate.sources.files import read_landing_table
from tablegate.sources.replace import remove_matching
from tablegate.sources.sinks import write_table

#: Columns that name a person, and those that may.
IDENTIFIERS = ["id", "first_name", "last_name", "email", "ip_address", "cc_mod"]
FREE_TEXT = ["comments"]


def _as_curated(users: DataFrame) -> DataFrame:
    return tag_column(rename_column(users, "cc", "cc_mod"), "cc_mod", MODIFIED_TAG)


def merge_into_history(history: str | None, batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of user records into the history stored at ``history`` (None: a new one).

    The merged history is written to ``target`` as a whole, so readers of the old one are not disturbed.
    """
    spark = batch.sparkSession
    stored = None if history is None else spark.read.parquet(history)
    write_table(merge_versions(stored, _as_curated(batch), "id", "registration_dttm"), target)
    return spark.read.parquet(target)


def maintain_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's registrations as versions: built from user_records, then merged with the drift batch."""
    work = new_work_dir(spark, "history")
    merge_into_history(None, read_landing_table(spark, data_dir, "user_records"), f"{work}/first")
    return merge_into_history(f"{work}/first", conformed_drift(spark, data_dir), f"{work}/second")


def attach_user_state_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity event with its user's country, title and salary as they stood at that moment."""
    events = read_landing_table(spark, data_dir, "events")
    time = F.col("ts") if dict(events.dtypes)["ts"] == "timestamp" else utc_instant(F.col("ts"))
    events = events.select("event_id", time.alias("event_ts"), "user_id", "event_type", "value", "props")
    users = read_landing_table(spark, data_dir, "user_records").select(
        F.col("id").cast("bigint").alias("user_id"), F.col("registration_dttm").alias("event_ts"), "country", "title", "salary"
    )
    found = attach_state(events, users, "user_id", "event_ts")
    state = F.col("state")
    return found.select(*events.columns, state["event_ts"].alias("valid_from"), *(state[c].alias(c) for c in ("country", "title", "salary")))


def _usable(field: T.StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.trim(column) != ""
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return column.isNotNull() & ~F.isnan(column)
    return column.isNotNull()


def golden_records(users: DataFrame, identities: DataFrame) -> DataFrame:
    """One record per identity: each field's latest usable value, chosen on its own.

    ``identities`` has id, identity and group_size.  Null, NaN, '' and spaces are not usable.  At equal times
    the greatest value is taken.  Values are first reduced per id, in the tasks that read them; only those of
    ids that share their identity with others are then brought together.
    """
    fields = [field for field in users.schema if field.name not in ("id", "registration_dttm")]

    def candidate(field: T.StructField) -> Column:
        value = F.col(field.name)
        parts = [F.col("registration_dttm").alias("time"), value.alias("value")]
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            # The text tells 0.0 from -0.0, which are equal as numbers.
            parts.append(value.cast("string").alias("text"))
        return F.struct(*parts)

    best = [F.max(F.when(_usable(field), candidate(field))).alias(field.name) for field in fields]
    per_id = users.where("id is not null").groupBy("id").agg(F.max("registration_dttm").alias("last_registration"), *best)
    named = per_id.join(identities, "id").drop("id")
    merged = named.where("group_size > 1").groupBy("identity").agg(
        F.first("group_size").alias("group_size"),
        F.max("last_registration").alias("last_registration"),
        *(F.max(field.name).alias(field.name) for field in fields),
    )
    joined = named.where("group_size = 1").unionByName(merged)
    return joined.select("identity", "group_size", "last_registration", *(F.col(f.name)["value"].alias(f.name) for f in fields))


def golden_record_per_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per identity with the latest usable value of every field."""
    users = read_landing_table(spark, data_dir, "user_records")
    return golden_records(users, link_identities(users))


def erase_users(target: str, ids: DataFrame) -> DataFrame:
    """Erase all rows of the listed ids from the files of a curated table; ``ids`` has one column.

    Returns one row: rows_erased, ids_asked and ids_not_found (distinct ids without a row).  Ids compare as numbers.
    Every Parquet file below ``target`` is looked at, left-overs of stopped runs included, and files that hold such rows are
    rewritten without them, each in one step.  After a stop, run it again.
    """
    spark = ids.sparkSession
    asked = ids.toDF("id").where("id is not null").distinct()
    held = spark.read.parquet(target).select(F.col("id").cast(ids.schema[0].dataType).alias("id"))
    counts = asked.join(held, "id", "left_anti").agg(F.count("*").alias("ids_not_found")).first()
    total = asked.count()
    erased = remove_matching(target, asked, "id")
    return spark.createDataFrame([(erased, total, counts.ids_not_found)], "rows_erased long, ids_asked long, ids_not_found long")


def erase_users_on_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table after erasing every id that the drift batch lists."""
    target = curate_user_batch(spark, data_dir).inputFiles()[0].rsplit("/", 1)[0]
    erase_users(target, read_landing_table(spark, data_dir, "user_records_drift").select("id"))
    return spark.read.parquet(target)


def publish_masked(curated: DataFrame, key_file: str, target: str) -> DataFrame:
    """Write a copy of curated rows that holds tokens for identifiers and no free text.

    The same key gives the same tokens for equal values of a column, in every run.  ``target`` must not exist.
    """
    spark = curated.sparkSession
    write_table(tokenised(curated.drop(*FREE_TEXT), IDENTIFIERS, read_key(spark, key_file)), target)
    return spark.read.parquet(target)


# DuckDB statements over the landing tables that state what the jobs return.
USERS_AFTER_ERASURE_SQL = """
SELECT DISTINCT registration_dttm, id, first_name, last_name, email, gender, ip_address,
       cc AS cc_mod, country, birthdate, salary, title, comments
FROM user_records
WHERE id IS NULL OR id NOT IN (SELECT id FROM user_records_drift WHERE id IS NOT NULL)
"""
STATE_TIMES_OF_EVENTS_SQL = """
SELECT event_id, ts AT TIME ZONE 'UTC' AS event_ts, user_id, event_type, value, props,
       (SELECT max(registration_dttm) FROM user_records u
        WHERE u.id = e.user_id AND u.registration_dttm <= e.ts AT TIME ZONE 'UTC') AS valid_from
FROM events e
"""
VALIDITY_SPANS_SQL = """
WITH times AS (
  SELECT id, registration_dttm AS valid_from FROM user_records
  UNION
  SELECT CAST(id AS INTEGER), registration_dttm FROM user_records_drift WHERE id BETWEEN -2147483648 AND 2147483647)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to
FROM times WHERE id IS NOT NULL AND valid_from IS NOT NULL
"""
