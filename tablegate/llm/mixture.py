"""Mixing sources to target weights: documents in random order, up to the word where each source's budget ends.

Every document gets a hash-random key.  Rows are range-sorted by source and key,
running totals of their sizes are added up across the ranges, and the running
total says where a source's budget is spent.  A budget beyond the source's size
repeats all its documents first.  Only ids, keys and sizes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.llm.exchange import checkpoint_root
from tablegate.llm.words import WORD_PATTERN

#: A source is repeated at most this often.
MOST_EPOCHS = 3


def running_totals(rows: DataFrame, order: list, value: str, group: str | None = None) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all earlier rows (of the same group) in this order.

    Rows are cut into sorted ranges; sums per range are added up first, so no
    task sees more than one range.  Values are stored, so that ranges stay put.
    """
    checkpoint_root(rows.sparkSession)
    keys = [F.col(group)] if group else []
    laid = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = laid.groupBy(*keys, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, F.col("_range"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    laid = laid.withColumn("_inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    match = laid["_range"] == sums["_range"]
    if group:
        match &= laid[group].eqNullSafe(sums[group])
    return laid.join(sums, match).select(
        *(laid[c] for c in rows.columns), (F.col("_start") + F.col("_inside")).alias("before")
    )


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, source_size, target) from rows with source and size.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the
    total size.  A target stops at ``MOST_EPOCHS`` times its source; the excess is
    shared again by weight.  That is min(cap, level * weight) for one level, the
    highest that any number of capped sources gives.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    ranked = running_totals(sources, [F.col("source").asc_nulls_last()], "one")
    weighed = ranked.select(
        "source", "source_size", (F.col("before") % 3 + 1).alias("weight"), (MOST_EPOCHS * F.col("source_size")).alias("cap")
    )
    by_ratio = [(F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last()]
    capped = running_totals(weighed, by_ratio, "cap").withColumnRenamed("before", "capped")
    spread = running_totals(capped, by_ratio, "weight").withColumnRenamed("before", "passed").checkpoint()
    total, weights = spread.agg(F.sum("source_size")).scalar(), spread.agg(F.sum("weight")).scalar()
    levels = spread.select(((total - F.col("capped")) / (weights - F.col("passed"))).alias("level"))
    target = F.least(F.col("cap").cast("double"), levels.agg(F.max("level")).scalar() * F.col("weight"))
    return spread.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies, part, taken and the document's random key.

    Size counts words (null text: 0).  ``copies`` are whole copies, ``part`` the first words of one more:
    the document in which the source's budget ends is cut there.  ``taken`` counts the words of both.  Equal rows get
    equal keys and are taken one after another.  The same rows give the same mix.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")).checkpoint()
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id")]
    placed = running_totals(sized, order, "size", "source")
    targets = source_targets(sized).withColumnRenamed("source", "of_source")
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), budget - whole * F.col("source_size") - F.col("before"))
    last = F.least(rest, F.col("size"))
    copies = F.when(F.col("size") > 0, whole + (last == F.col("size")).cast("int")).otherwise(0)
    return (
        placed.join(targets, placed["source"].eqNullSafe(targets["of_source"]))
        .withColumns({"copies": copies.cast("int"), "part": F.when(last < F.col("size"), last).otherwise(0).cast("long")})
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies", "part",
            (F.col("copies") * F.col("size") + F.col("part")).alias("taken"), "key",
        )
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count``, white space as it is."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), F.lit(1), count), "")


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, with ``copies``, the number of whole copies.

    The document in which a source's budget ends has a row of its own for the words taken from it (copies: 1).
    Columns may have any names; one named copies is replaced.
    """
    taken = mix_sources(docs, seed).where("taken > 0").groupBy("key").agg(F.max("copies").alias("copies"), F.max("part").cast("int").alias("part"))
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    cut = F.when(F.col("part") > 0, first_words(F.col("doc.text"), F.col("part")))
    pieces = F.array(F.struct("copies", F.col("doc.text").alias("text")), F.struct(F.lit(1).alias("copies"), cut.alias("text")))
    pieces = F.filter(pieces, lambda piece: (piece["copies"] > 0) & piece["text"].isNotNull())
    return keyed.join(taken, "key").select("doc", F.explode(pieces).alias("piece")).select(
        *(F.col("piece.text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "copies"), "piece.copies"
    )
