"""Exact deduplication of texts against a persistent index of their digests.

The index is a Spark table with one entry per distinct text: the SHA-256 digest of
the text with A-Z lower-cased, and the id of the row that stays.  It is bucketed and
sorted by digest.  A delivery is first reduced to one row per digest within each
task, then joined to the index by a sort-merge anti-join that leaves the index where
it lies.  What the index lacks is appended.  Texts themselves are never shuffled.

Rules for odd input: a null text counts as empty; empty texts equal each other; a row
without an id stays only if no equal text has one; of rows repeated with their id one
stays; other columns play no part.  An empty delivery adds nothing.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.session import checkpoint_root

#: Digests with more than one row in this many get a broadcast join, so at most this many are broadcast.
MOST_FREQUENT = 1000


def normalised(text: str) -> Column:
    """The text as it is compared: null as empty, A-Z lower-cased, all else as it is."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, row, digest) of every row, stored, so that each text is read once."""
    checkpoint_root(docs.sparkSession)
    digest = F.unhex(F.sha2(normalised(text_column), 256))
    return docs.select(F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"), digest.alias("digest")).checkpoint()


def open_index(spark: SparkSession, folder: str, id_type: str = "bigint", table: str | None = None, buckets: int | None = None) -> str:
    """The name of the index table, which is made below ``folder`` if the catalog lacks it.

    Take a bucket for every few million texts expected.  With at least as many buckets as
    shuffle partitions (the default) a delivery is brought to the index, not the reverse.
    """
    table = table or f"digests_{uuid.uuid4().hex}"
    if not spark.catalog.tableExists(table):
        empty = spark.createDataFrame([], f"digest binary, doc_id {id_type}, row bigint")
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        empty.write.bucketBy(buckets, "digest").sortBy("digest").option("path", folder).saveAsTable(table)
    return table


def append_new(digests: DataFrame, table: str) -> None:
    """Add the texts of a delivery that the index lacks; of equal ones the row with the largest id.

    Entries already there stay.  Adding a delivery again, as after a stop, adds nothing twice.
    """
    spark = digests.sparkSession
    # Stored, because the anti-join would else move below the grouping and meet every copy.
    last = digests.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last")).checkpoint()
    fresh = last.join(spark.table(table).hint("merge"), "digest", "left_anti")
    fresh.select("digest", "last.doc_id", "last.row").write.insertInto(table)


def copies(digests: DataFrame, table: str) -> DataFrame:
    """Per row of ``digests``: doc_id, keep_id (the row of that text that stays), group_size, kept, text_sha256.

    Digests that hold over a thousandth of all rows are joined by broadcast, so a text on a
    third of all rows stays spread over all tasks.
    """
    index = digests.sparkSession.table(table).select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = sizes.join(index.hint("merge"), "digest")
    frequent = F.broadcast(groups.where(F.col("group_size") * MOST_FREQUENT > digests.count()))
    rare = digests.join(frequent.select("digest"), "digest", "left_anti").join(groups, "digest")
    return digests.join(frequent, "digest").unionByName(rare).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_newest(docs: DataFrame, folder: str) -> DataFrame:
    """Decide which row of each text stays, the largest id, by an index made below ``folder``.

    The rows with the larger ids go into the index first, so that older copies find them there.
    """
    digests = text_digests(docs)
    table = open_index(docs.sparkSession, folder, docs.schema["doc_id"].dataType.simpleString())
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    newer = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    append_new(digests.where(newer), table)
    append_new(digests.where(~newer), table)
    return copies(digests, table)
