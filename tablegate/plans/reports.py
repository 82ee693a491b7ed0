"""Data-quality and activity reports over the user landing batch.

All are aggregations that Spark pre-aggregates per task before the shuffle;
whole-row distinct is applied only where repeated rows would change the
answer (a distinct-id count does not need it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.text import (
    birth_date,
    birthdate_ok,
    card_ok,
    email_ok,
    gender_ok,
    ipv4_ok,
    normalized_email,
)
from tablegate.functions.time import utc_date
from tablegate.functions.rows import normalized_columns
from tablegate.plans.curate import curate_user_batch
from tablegate.sources.files import read_landing_table

# Columns whose values the format report checks, in report order.
FORMAT_RULES = {
    "email": email_ok,
    "ip_address": ipv4_ok,
    "birthdate": birthdate_ok,
    "gender": gender_ok,
    "cc": card_ok,
}
# Number of titles reported per country.
TOP_TITLES = 3
# Distinct ids from which an IP address counts as shared.
SHARED_IP_MIN_IDS = 20


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "user_records")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, exact '' values and distinct non-null values.

    Columns are unpivoted into (position, digest of the value) pairs and aggregated
    twice: first per distinct value (combined map-side), then per column.
    NaN counts as one value, 0.0 equals -0.0, and times count in microseconds.
    An empty table has every column with zero rows.
    """
    entries, columns = [], []
    for pos, (f, c) in enumerate(zip(df.schema.fields, normalized_columns(df), strict=True), start=1):
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        entries.append(F.struct(F.lit(pos).alias("position"), F.unhex(F.md5(c.cast("string"))).alias("value")))
        columns.append((f.name, pos, isinstance(f.dataType, T.StringType)))
    cells = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    per_value = cells.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value") == F.unhex(F.md5(F.lit(""))), F.col("n"))).alias("empty"),
        F.count("value").alias("distinct_values"),
    )
    listed = df.sparkSession.createDataFrame(columns, "column_name string, position int, is_text boolean")
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows", "nulls", "empty", "distinct_values")}
    return listed.join(counts, "position", "left").select(
        "column_name",
        "position",
        count["rows"].alias("rows"),
        count["nulls"].alias("nulls"),
        F.when(F.col("is_text"), count["empty"]).alias("empty_strings"),
        count["distinct_values"].alias("distinct_values"),
    )


def profile_user_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, empty strings and distinct values for every column."""
    return column_profile(_users(spark, data_dir))


def registrations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows and distinct ids per UTC registration day."""
    rows = _users(spark, data_dir).distinct().where(F.col("registration_dttm").isNotNull())
    return rows.groupBy(utc_date(F.col("registration_dttm")).alias("day")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def top_titles_per_country(spark: SparkSession, data_dir: str, k: int = TOP_TITLES) -> DataFrame:
    """The k titles held by the most distinct ids per country (ties: byte order)."""
    df = _users(spark, data_dir)
    valid = (
        F.col("country").isNotNull() & (F.col("country") != "")
        & F.col("title").isNotNull() & (F.col("title") != "")
        & F.col("id").isNotNull()
    )
    users = df.where(valid).groupBy("country", "title").agg(F.count_distinct("id").alias("users"))
    w = Window.partitionBy("country").orderBy(F.col("users").desc(), F.col("title"))
    ranked = users.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("country", F.col("rank").cast("int"), "title", "users")


def salary_by_title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean salary per title over the distinct rows."""
    rows = _users(spark, data_dir).distinct()
    counted = rows.where(F.col("salary").isNotNull() & ~F.isnan("salary"))
    return counted.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("avg_salary"),
    )


def registration_history_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last registration, distinct registrations and emails per id."""
    rows = _users(spark, data_dir).where(F.col("id").isNotNull()).distinct()
    return rows.groupBy("id").agg(
        F.min("registration_dttm").alias("first_registration"),
        F.max("registration_dttm").alias("last_registration"),
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct(F.nullif(F.lower(F.trim("email")), F.lit(""))).alias("distinct_emails"),
    )


def field_changes(df: DataFrame, key: str = "id", order: str = "registration_dttm") -> DataFrame:
    """For each key, the columns that changed between consecutive rows.

    Keys with two rows at the same time are left out.  The predecessor of a
    row is found within its (key, UTC day) window; the first row of a day
    takes the last row of the key's previous day from a per-day summary,
    which also carries whether the day holds a tie.  A key with very many
    rows is so spread over its days instead of one window.  Texts are only
    compared, so their digests travel instead.
    """
    others = [c for c in df.columns if c not in (key, order)]
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)} - {key}
    rows = df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
    rows = rows.select(*[F.unhex(F.md5(c)).alias(c) if c in texts else F.col(c) for c in df.columns]).distinct()
    rows = rows.withColumn("_day", utc_date(F.col(order)))
    packed = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in others])
    in_day = Window.partitionBy(key, "_day").orderBy(order)
    same_time = Window.partitionBy(key, "_day", order)
    rows = rows.withColumn("_prev", F.lag(packed).over(in_day)).withColumn(
        "_tie", F.count(F.lit(1)).over(same_time) > 1
    )
    days = rows.groupBy(key, "_day").agg(F.max(packed).alias("_last"), F.max("_tie").alias("_tie_day"))
    by_day = Window.partitionBy(key).orderBy("_day")
    carried = days.select(
        key,
        "_day",
        F.lag("_last").over(by_day).alias("_prev_day"),
        F.max("_tie_day").over(Window.partitionBy(key)).alias("_tied_key"),
    )
    rows = rows.join(carried, [key, "_day"]).where(~F.col("_tied_key"))
    rows = rows.withColumn("_p", F.coalesce("_prev", "_prev_day")).where(F.col("_p").isNotNull())
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_p")[c]), F.lit(c)) for c in others]),
        lambda x: x.isNotNull(),
    )
    return rows.select(
        key,
        F.col("_p")[order].alias("from_ts"),
        F.col(order).alias("to_ts"),
        changed.alias("changed_columns"),
    )


def field_changes_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that changed between consecutive registrations of each id."""
    return field_changes(_users(spark, data_dir))


def validate_field_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and failed values per column under simple format rules.

    One aggregation pass computes all counts; the result is unpivoted.
    """
    df = _users(spark, data_dir)
    aggs = []
    for name, rule in FORMAT_RULES.items():
        c = F.col(name)
        checked = c.isNotNull() & (c != "")
        aggs += [F.count_if(checked).alias(f"{name}__checked"), F.count_if(checked & ~rule(c)).alias(f"{name}__failed")]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__checked`, `{n}__failed`" for n in FORMAT_RULES)
    return counts.selectExpr(f"stack({len(FORMAT_RULES)}, {stack}) as (column_name, checked, failed)")


def normalize_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null birthdate text with its date (null when unusable)."""
    texts = _users(spark, data_dir).where(F.col("birthdate").isNotNull()).select("birthdate").distinct()
    return texts.select("birthdate", birth_date(F.col("birthdate")).alias("birth_date"))


def users_sharing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails used by two or more distinct ids, with those ids.

    (email, id) pairs are made distinct first, so the id list of an email is
    bounded by its distinct ids, never by its rows.
    """
    pairs = (
        _users(spark, data_dir)
        .select(normalized_email(F.col("email")).alias("email"), "id")
        .where(F.col("email").isNotNull() & F.col("id").isNotNull())
        .distinct()
    )
    grouped = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("n_ids") >= 2)


def ip_shared_by_many_ids(spark: SparkSession, data_dir: str, min_ids: int = SHARED_IP_MIN_IDS) -> DataFrame:
    """IP addresses used by at least ``min_ids`` distinct ids (shared gateways)."""
    df = _users(spark, data_dir)
    valid = F.col("ip_address").isNotNull() & (F.col("ip_address") != "") & F.col("id").isNotNull()
    counts = df.where(valid).groupBy("ip_address").agg(F.count_distinct("id").alias("distinct_ids"))
    return counts.where(F.col("distinct_ids") >= min_ids)


def reconcile_counts(landing: DataFrame, curated: DataFrame, key: str = "country") -> DataFrame:
    """Landing and curated row counts per key value (null is its own group).

    Both sides are tagged and unioned into one aggregation, so no join on a
    nullable key is needed.
    """
    both = landing.select(F.col(key), F.lit(1).alias("_l"), F.lit(0).alias("_c")).unionByName(
        curated.select(F.col(key), F.lit(0).alias("_l"), F.lit(1).alias("_c"))
    )
    return both.groupBy(key).agg(
        F.sum("_l").cast("bigint").alias("landing_rows"), F.sum("_c").cast("bigint").alias("curated_rows")
    ).withColumn("removed", F.col("landing_rows") - F.col("curated_rows"))


def reconcile_curated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing and curated rows per country and how many the dedup removed."""
    curated = curate_user_batch(spark, data_dir)
    return reconcile_counts(_users(spark, data_dir), curated)


# DuckDB statements over the landing tables that state what the reports
# return; the tests compare the jobs with them.
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {pos} AS position, count(*) AS rows, "
    f"count(*) - count({name}) AS nulls, "
    + (f"count(*) FILTER (WHERE {name} = '')" if kind == "text" else "CAST(NULL AS BIGINT)")
    + f" AS empty_strings, count(DISTINCT {name}) AS distinct_values FROM user_records"
    for pos, (name, kind) in enumerate(
        [("registration_dttm", "ts"), ("id", "int"), ("first_name", "text"), ("last_name", "text"),
         ("email", "text"), ("gender", "text"), ("ip_address", "text"), ("cc", "text"),
         ("country", "text"), ("birthdate", "text"), ("salary", "double"), ("title", "text"),
         ("comments", "text")],
        start=1,
    )
)
REGISTRATIONS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', registration_dttm) AS DATE) AS day, count(*) AS registrations,
       count(DISTINCT id) AS distinct_ids
FROM (SELECT DISTINCT * FROM user_records) WHERE registration_dttm IS NOT NULL GROUP BY 1
"""
TOP_TITLES_PER_COUNTRY_SQL = """
WITH u AS (
  SELECT country, title, count(DISTINCT id) AS users FROM user_records
  WHERE country IS NOT NULL AND country <> '' AND title IS NOT NULL AND title <> '' AND id IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY users DESC, title) AS rank FROM u)
SELECT country, CAST(rank AS INTEGER) AS rank, title, users FROM r WHERE rank <= 3
"""
SALARY_BY_TITLE_SQL = """
SELECT title, count(*) AS n, min(salary) AS min_salary, max(salary) AS max_salary, avg(salary) AS avg_salary
FROM (SELECT DISTINCT * FROM user_records) WHERE salary IS NOT NULL AND NOT isnan(salary) GROUP BY title
"""
REGISTRATION_HISTORY_SQL = """
SELECT id, min(registration_dttm) AS first_registration, max(registration_dttm) AS last_registration,
       count(*) AS registrations,
       count(DISTINCT nullif(lower(trim(email)), '')) AS distinct_emails
FROM (SELECT DISTINCT * FROM user_records) WHERE id IS NOT NULL GROUP BY id
"""
FIELD_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_records WHERE id IS NOT NULL AND registration_dttm IS NOT NULL),
t AS (SELECT id FROM d GROUP BY id, registration_dttm HAVING count(*) > 1),
k AS (SELECT * FROM d WHERE id NOT IN (SELECT id FROM t)),
l AS (
  SELECT *, lag(registration_dttm) OVER w AS p_ts, lag(first_name) OVER w AS p_first_name,
         lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email, lag(gender) OVER w AS p_gender,
         lag(ip_address) OVER w AS p_ip_address, lag(cc) OVER w AS p_cc, lag(country) OVER w AS p_country,
         lag(birthdate) OVER w AS p_birthdate, lag(salary) OVER w AS p_salary, lag(title) OVER w AS p_title,
         lag(comments) OVER w AS p_comments
  FROM k WINDOW w AS (PARTITION BY id ORDER BY registration_dttm))
SELECT id, p_ts AS from_ts, registration_dttm AS to_ts,
       list_filter([
         CASE WHEN first_name IS DISTINCT FROM p_first_name THEN 'first_name' END,
         CASE WHEN last_name IS DISTINCT FROM p_last_name THEN 'last_name' END,
         CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
         CASE WHEN gender IS DISTINCT FROM p_gender THEN 'gender' END,
         CASE WHEN ip_address IS DISTINCT FROM p_ip_address THEN 'ip_address' END,
         CASE WHEN cc IS DISTINCT FROM p_cc THEN 'cc' END,
         CASE WHEN country IS DISTINCT FROM p_country THEN 'country' END,
         CASE WHEN birthdate IS DISTINCT FROM p_birthdate THEN 'birthdate' END,
         CASE WHEN salary IS DISTINCT FROM p_salary THEN 'salary' END,
         CASE WHEN title IS DISTINCT FROM p_title THEN 'title' END,
         CASE WHEN comments IS DISTINCT FROM p_comments THEN 'comments' END], lambda x: x IS NOT NULL) AS changed_columns
FROM l WHERE p_ts IS NOT NULL
"""
FIELD_FORMATS_SQL = r"""
WITH v AS (
  SELECT
    email, ip_address, birthdate, gender, cc,
    NOT (len(string_split(email, '@')) = 2 AND strpos(email, '@') > 1
         AND strpos(split_part(email, '@', 2), '.') > 0 AND NOT regexp_matches(email, '\s')) AS email_bad,
    NOT (regexp_matches(ip_address, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
         AND list_bool_and(list_transform(string_split(ip_address, '.'), lambda o: TRY_CAST(o AS INTEGER) <= 255))) AS ip_bad,
    NOT (regexp_matches(birthdate, '^\d{1,2}/\d{1,2}/\d{4}$')
         AND try_strptime(birthdate, '%m/%d/%Y') IS NOT NULL) AS birthdate_bad,
    gender NOT IN ('Female', 'Male', 'Non-binary') AS gender_bad,
    NOT regexp_matches(cc, '^\d{13,19}$') AS cc_bad
  FROM user_records)
SELECT 'email' AS column_name, count(*) FILTER (WHERE email <> '') AS checked, count(*) FILTER (WHERE email <> '' AND email_bad) AS failed FROM v
UNION ALL SELECT 'ip_address', count(*) FILTER (WHERE ip_address <> ''), count(*) FILTER (WHERE ip_address <> '' AND ip_bad) FROM v
UNION ALL SELECT 'birthdate', count(*) FILTER (WHERE birthdate <> ''), count(*) FILTER (WHERE birthdate <> '' AND birthdate_bad) FROM v
UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender <> ''), count(*) FILTER (WHERE gender <> '' AND gender_bad) FROM v
UNION ALL SELECT 'cc', count(*) FILTER (WHERE cc <> ''), count(*) FILTER (WHERE cc <> '' AND cc_bad) FROM v
"""
NORMALIZED_BIRTHDATES_SQL = r"""
WITH t AS (SELECT DISTINCT birthdate, trim(birthdate) AS b FROM user_records WHERE birthdate IS NOT NULL)
SELECT birthdate,
       CAST(CASE WHEN regexp_matches(b, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(b, '%m/%d/%Y')
                 WHEN regexp_matches(b, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(b, '%Y-%m-%d') END AS DATE) AS birth_date
FROM t
"""
USERS_SHARING_EMAIL_SQL = f"""
WITH p AS (
  SELECT DISTINCT nullif(lower({_TRIM.format(c='email')}), '') AS email, id FROM user_records)
SELECT email, count(*) AS n_ids, list_sort(list(id)) AS ids FROM p
WHERE email IS NOT NULL AND id IS NOT NULL GROUP BY email HAVING count(*) >= 2
"""
SHARED_IPS_SQL = """
SELECT ip_address, count(DISTINCT id) AS distinct_ids FROM user_records
WHERE ip_address IS NOT NULL AND ip_address <> '' AND id IS NOT NULL
GROUP BY ip_address HAVING count(DISTINCT id) >= 20
"""
RECONCILED_COUNTS_SQL = """
WITH l AS (SELECT country, count(*) AS landing_rows FROM user_records GROUP BY country),
c AS (SELECT country, count(*) AS curated_rows FROM (SELECT DISTINCT * FROM user_records) GROUP BY country)
SELECT l.country, landing_rows, curated_rows, landing_rows - curated_rows AS removed
FROM l JOIN c ON l.country IS NOT DISTINCT FROM c.country
"""
