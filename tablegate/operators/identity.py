"""Linking ids into identities through shared attribute values.

Ids and attribute values (normalised emails, card numbers) form a bipartite
graph: an edge joins an id to each value it uses.  Each id is first linked to
the smallest id of each of its values, so a value shared by millions of ids
makes millions of links, not their square, and the values themselves travel no
further.  Values of a single id make no links at all.

Links are then bent towards smaller ids until every component is a star around
its smallest one.  Each round's links are written below the session's
checkpoint folder and read back, so that a plan never holds more than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.session import delete_own_path, new_work_dir


def value_links(edges: DataFrame, node: str = "id", value: str = "key") -> DataFrame:
    """Links (a, b) from each node to the smallest node that shares one of its values."""
    held = edges.select(F.col(node).alias("a"), F.col(value).alias("v"))
    shared = held.groupBy("v").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").select("v", "b")
    return held.join(shared, "v").where("a > b").select("a", "b")


def _bent(links: DataFrame) -> DataFrame:
    """One round: (a, b, moved) with a > b, connecting what the links (a, b) connect."""
    # The lower end of a link gives way to the smallest node it is linked to itself.
    lowest = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
    higher = links.join(lowest, "b", "left").select("a", F.coalesce("low", "b").alias("b"), F.col("low").isNotNull().alias("moved"))
    # Of the lower ends of a node, all but the smallest are linked to that one.
    lowest = higher.groupBy("a").agg(F.min("b").alias("low"))
    apart = F.col("b") > F.col("low")
    ends = F.array(
        F.struct("a", F.col("low").alias("b"), (F.col("moved") | apart).alias("moved")),
        F.when(apart, F.struct(F.col("b").alias("a"), F.col("low").alias("b"), F.lit(True).alias("moved"))),
    )
    bent = higher.join(lowest, "a").select(F.explode(F.array_compact(ends)).alias("link")).select("link.*")
    return bent.groupBy("a", "b").agg(F.max("moved").alias("moved"))


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that the links (a, b) join to another; the component is its smallest node."""
    spark = links.sparkSession
    folder, turn = new_work_dir(spark, "components"), 0
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    bent = ordered.distinct().withColumn("moved", F.lit(True))
    while True:  # ends only ever fall, so this ends
        bent.write.parquet(f"{folder}/{turn}")
        stored = spark.read.schema(bent.schema).parquet(f"{folder}/{turn}")
        if turn:
            delete_own_path(spark, f"{folder}/{turn - 1}")
        if stored.where("moved").isEmpty():
            roots = stored.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return stored.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        bent, turn = _bent(stored.select("a", "b")), turn + 1


def connected_components(edges: DataFrame, node: str = "id", value: str = "key") -> DataFrame:
    """Component label (smallest node) for every node of ``edges``.

    ``edges`` holds (node, value) pairs; nodes without edges should be added
    by the caller as their own component.
    """
    found = linked_components(value_links(edges, node, value)).withColumnRenamed("node", node)
    return edges.select(node).distinct().join(found, node, "left").select(node, F.coalesce("component", node).alias("component"))
