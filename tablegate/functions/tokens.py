"""Keyed tokens: HMAC-SHA-256 of values as column expressions.

The key is a column of a one-row table read from storage, never a literal, so it shows in no
plan, message or event log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A shorter key could be guessed.
LEAST_KEY_LENGTH = 32


def read_key(spark: SparkSession, uri: str) -> DataFrame:
    """The key stored as the only line of a text file, ready for ``tokens``: one row (inner, outer)."""
    lines = spark.read.text(uri).where("value != ''")
    lengths = [row[0] for row in lines.select(F.length("value")).limit(2).collect()]
    if len(lengths) != 1 or lengths[0] < LEAST_KEY_LENGTH:
        raise ValueError(f"{uri} must hold one key of at least {LEAST_KEY_LENGTH} characters on a line of its own")
    # The hash of the key fills half a block of 64 bytes; each half of HMAC mixes it with its own pad.
    key = F.sha2("value", 256)
    bytes_of = lambda pad: F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda at: F.lpad(F.hex(F.coalesce(F.conv(F.nullif(F.substring(key, at * 2 + 1, F.lit(2)), F.lit("")), 16, 10).cast("int"), F.lit(0)).bitwiseXOR(F.lit(pad))), 2, "0"),
    )
    return lines.select(*(F.unhex(F.array_join(bytes_of(pad), "")).alias(name) for name, pad in (("inner", 0x36), ("outer", 0x5C))))


def token(value: Column, domain: str, inner: Column, outer: Column) -> Column:
    """The token of a value within a domain: null stays null and an empty text stays empty."""
    text = value.cast("string")
    message = F.concat(F.lit(f"{domain}:"), text).cast("binary")
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
    return F.when(text == "", text).when(text.isNotNull(), digest)


def tokenised(rows: DataFrame, columns: list[str], key: DataFrame) -> DataFrame:
    """``rows`` with tokens in place of the values of ``columns``; each column is a domain of its own."""
    keyed = rows.crossJoin(F.broadcast(key.toDF("_inner", "_outer")))  # the key is a single row
    return keyed.select(*(token(F.col(c), c, F.col("_inner"), F.col("_outer")).alias(c) if c in columns else F.col(c) for c in rows.columns))
