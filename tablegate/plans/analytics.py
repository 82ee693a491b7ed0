"""Estimates, samples, identity links and learned models over the user batch.

Estimates use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), computed in one pass with partial
aggregation per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.functions.rows import row_digest, row_hash
from tablegate.functions.text import normalized_card, normalized_email
from tablegate.operators.identity import linked_components, value_links
from tablegate.sources.files import read_landing_table

# Relative standard error of the distinct-email sketch (about 0.9% at the
# resulting precision), well inside a 5% bound at 95% confidence.
EMAIL_SKETCH_RSD = 0.01
# Relative standard error of the distinct-row sketch (about 0.6% at the
# resulting precision), so a 2% bound holds at more than three sigma.
ROW_SKETCH_RSD = 0.007
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 2000
QUANTILES = [0.5, 0.9, 0.99]
# Share from which a country is reported as frequent; countries between 4%
# and 5% may be reported too, so the cut sits in the middle.
FREQUENT_SHARE = 0.045
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "user_records")


def approx_distinct_emails_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct normalised emails per country (within 5%)."""
    emails = _users(spark, data_dir).select("country", normalized_email(F.col("email")).alias("e"))
    return emails.where(F.col("e").isNotNull()).groupBy("country").agg(
        F.approx_count_distinct("e", EMAIL_SKETCH_RSD).cast("double").alias("est_distinct_emails")
    )


def approx_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and a sketch estimate of distinct whole rows.

    Each row is reduced to a 64-bit hash of its values (doubles normalised so
    NaN and -0.0 hash like their equals) and fed to a HyperLogLog++ sketch:
    one pass, and only the sketch registers are shuffled.  Hash collisions
    among 10^9 distinct rows are expected well below one.
    """
    df = _users(spark, data_dir)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(row_hash(df), ROW_SKETCH_RSD).cast("double").alias("est_distinct_rows"),
    )


def approx_salary_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile salary per country within 1% rank error."""
    df = _users(spark, data_dir).where(F.col("salary").isNotNull() & ~F.isnan("salary"))
    q = F.percentile_approx("salary", QUANTILES, QUANTILE_ACCURACY)
    return df.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "country", "n", *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)]
    )


def frequent_countries_approx(spark: SparkSession, data_dir: str, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Countries holding at least ``min_share`` of the rows, with their share.

    Counts are combined inside each map task, so the shuffle carries one
    entry per country and task; the row total comes from the Parquet
    footers.  The shares are exact, which is no dearer than a sample because
    the scan is the cost.
    """
    df = _users(spark, data_dir)
    n = df.count()
    counts = df.groupBy("country").agg(F.count(F.lit(1)).alias("c"))
    shares = counts.select("country", (F.col("c") / F.lit(max(n, 1))).alias("est_share"))
    return shares.where(F.col("country").isNotNull() & (F.col("est_share") >= min_share))


def sample_distinct_rows(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """A repeatable sample of the distinct rows of ``df``: ``fraction`` of each stratum.

    Rows are ordered by a seeded digest of their values, and each stratum takes its
    first ones.  A share that is no whole number is rounded up or down by a seeded
    draw, so rows of small strata keep their chance.  Digests are counted by their
    first two bytes; only the block that holds a stratum's cut is ranked row by
    row, so a large stratum never sits in one task.
    """
    rows = df.withColumn("_digest", row_digest(df, seed))
    keys = rows.select(F.col(stratum).alias("_stratum"), F.substring("_digest", 1, 2).alias("_block"), "_digest").distinct()
    blocks = keys.groupBy("_stratum", "_block").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("_stratum").orderBy("_block")
    hashed = F.xxhash64(F.lit(seed), F.col("_stratum").isNull(), "_stratum")
    draw = hashed.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    share = F.lit(fraction) * F.sum("n").over(Window.partitionBy("_stratum"))
    blocks = blocks.withColumn("through", F.sum("n").over(in_order)).withColumn(
        "wanted", F.floor(share) + (draw < share - F.floor(share)).cast("long")
    )
    cut_blocks = blocks.where((F.col("through") >= F.col("wanted")) & (F.col("through") - F.col("n") < F.col("wanted"))).select(
        F.col("_stratum").alias("_s"), F.col("_block").alias("_b"), (F.col("wanted") - F.col("through") + F.col("n")).alias("left")
    )
    here = keys.join(cut_blocks, keys["_stratum"].eqNullSafe(cut_blocks["_s"]) & (keys["_block"] == cut_blocks["_b"]))
    ranked = here.withColumn("rank", F.row_number().over(Window.partitionBy("_s").orderBy("_digest")))
    cuts = ranked.where(F.col("rank") == F.col("left")).select("_s", F.col("_digest").alias("_last"))
    taken = rows.join(cuts, rows[stratum].eqNullSafe(cuts["_s"]) & (rows["_digest"] <= cuts["_last"]))
    return taken.select(*[rows[c] for c in df.columns]).distinct()


def sample_users_stratified(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable 1% sample of the distinct rows; every stratum keeps its share."""
    return sample_distinct_rows(_users(spark, data_dir), "country", fraction, seed)


def identity_edges(df: DataFrame) -> DataFrame:
    """(id, key) edges from normalised emails and card numbers."""
    email = normalized_email(F.col("email"))
    card = normalized_card(F.col("cc"))
    keys = F.array_compact(F.array(F.concat(F.lit("e:"), email), F.concat(F.lit("c:"), card)))
    return df.where(F.col("id").isNotNull()).select("id", F.explode(keys).alias("key"))


def link_identities(df: DataFrame) -> DataFrame:
    """id, identity (smallest linked id) and group_size for every non-null id."""
    ids = df.where(F.col("id").isNotNull()).select("id").distinct()
    linked = linked_components(value_links(identity_edges(df)))
    sizes = linked.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = linked.join(sizes, "component").select(F.col("node").alias("id"), "component", "group_size")
    return ids.join(grouped, "id", "left").select(
        "id", F.coalesce("component", "id").alias("identity"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size")
    )


def link_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids grouped into identities linked by shared emails or card numbers."""
    return link_identities(_users(spark, data_dir))


def identity_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many identities have each group size, to watch for over-linking
    through shared gateways or placeholder values: group_size, identities, ids."""
    linked = link_identities(_users(spark, data_dir))
    ids = linked.groupBy("group_size").agg(F.count(F.lit(1)).alias("ids"))
    return ids.select("group_size", F.expr("ids div group_size").alias("identities"), "ids")
