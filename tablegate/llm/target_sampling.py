"""Importance resampling: draw the documents whose word features look like those of target texts.

1. Tasks count hashed features (words and pairs of neighbouring words) in numpy arrays of
   fixed size; the sums over corpus and targets give every feature bucket its gain.
2. A second pass adds up the gains of each text.  Gumbel noise from the document's id turns
   weights into scores whose highest values are a weighted draw without replacement.
3. The last score drawn is found by a distributed quickselect: random rows serve as pivots,
   exact counts below, at and above each say between which two the last one lies, and only
   rows in between are looked at again.  Only what is drawn gets sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm import exchange
from tablegate.llm.mixture import running_totals
from tablegate.llm.words import slices, text_buffers

BUCKETS = 10_000
#: Words with more bytes are hashed one by one.
LONG_WORD = 64
#: Pivots tried in one pass of the selection.
PIVOTS = 31

_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[ord("0") : ord("9") + 1] = _IS_WORD[ord("A") : ord("Z") + 1] = _IS_WORD[ord("a") : ord("z") + 1] = True
_IS_WORD[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _crc_steps() -> np.ndarray:
    """What a byte does to a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def _crc_on(before: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 values continued over one stretch of bytes each."""
    order = np.argsort(-lengths, kind="stable")
    crc, starts, lengths = ~before[order], starts[order], lengths[order]
    long = int(np.searchsorted(-lengths, -LONG_WORD))
    for at in range(long):
        crc[at] = ~np.uint32(zlib.crc32(data[starts[at] : starts[at] + lengths[at]], int(~crc[at])))
    for byte in range(int(lengths[long]) if long < len(lengths) else 0):
        end = int(np.searchsorted(-lengths, -byte))
        part = crc[long:end]
        crc[long:end] = _STEPS[(part ^ data[starts[long:end] + byte]) & 255] ^ (part >> 8)
    found = np.empty_like(crc)
    found[order] = ~crc
    return found


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every feature, and each text's number of words."""
    data, offsets = text_buffers(texts)
    data = _LOWER[data]
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = _IS_WORD[data]
    first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts], last[cuts - 1] = word[1:-1][cuts], word[1:-1][cuts - 1]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    text = np.searchsorted(offsets, starts, side="right") - 1
    words = _crc_on(np.zeros(len(starts), dtype=np.uint32), data, starts, lengths)
    led = np.flatnonzero(text[1:] == text[:-1]) if len(text) else starts
    spaced = ~words[led]
    spaced = ~(_STEPS[(spaced ^ ord(" ")) & 255] ^ (spaced >> 8))
    pairs = _crc_on(spaced, data, starts[led + 1], lengths[led + 1])
    buckets = np.concatenate([words, pairs]) % np.uint32(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([text, text[led]]), np.bincount(text, minlength=len(texts))


def _bucket_counts(rows: DataFrame) -> np.ndarray:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(features(part.column("text"))[0], minlength=BUCKETS)
        yield exchange.count_rows({"": total})

    found = exchange.add_counts(rows.select("text").mapInArrow(count, exchange.COUNT_ROWS)).collect()
    return np.frombuffer(found[0][1], dtype=np.int64) if found else np.zeros(BUCKETS, dtype=np.int64)


def bucket_gains(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """1000 times the log of how much likelier a feature of each bucket is in the targets, rounded down."""
    corpus, target = _bucket_counts(docs), _bucket_counts(targets)
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)],
        dtype=np.int64,
    )


def text_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the floored mean gain of the text's features (none: 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, text, words = features(part.column("text"))
                count = words + np.maximum(words - 1, 0)
                total = np.bincount(text, weights=shared.value[buckets], minlength=len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(column) for column in (words, count, total // np.maximum(count, 1)))],
                    names=["doc_id", "n_words", "n_features", "weight"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def _key(values: Iterable) -> Column:
    return F.struct(*(value.alias(f"k{n}") for n, value in enumerate(values)))


def nth_key(keys: DataFrame, position: int, seed: int = 0) -> tuple | None:
    """The key at a position (from 1) in ascending order, or None if there is none.

    All columns together are the key; no two rows may be equal, and none hold nulls.  The driver
    sees ``PIVOTS`` keys a pass, and each pass leaves about that part of the rows for the next.
    """
    exchange.checkpoint_root(keys.sparkSession)
    types = [field.dataType for field in keys.schema]
    if position < 1:
        return None
    while True:
        pivots = sorted(tuple(row) for row in keys.orderBy(F.rand(seed)).limit(PIVOTS).collect())
        if not pivots:
            return None
        key = _key(F.col(name) for name in keys.columns)
        marks = [_key(F.lit(value).cast(kind) for value, kind in zip(pivot, types, strict=True)) for pivot in pivots]
        counts = keys.agg(*(F.count_if(key < mark) for mark in marks), *(F.count_if(key == mark) for mark in marks)).first()
        low, high, passed = None, None, 0
        for pivot, mark, below, at in zip(pivots, marks, counts[: len(marks)], counts[len(marks) :], strict=True):
            if below < position <= below + at:
                return pivot
            if below + at < position:
                low, passed = mark, below + at
            elif high is None:
                high = mark
        between = F.lit(True) if low is None else key > low
        keys = keys.where(between if high is None else between & (key < high)).checkpoint()
        position, seed = position - passed, seed + 1


def draw_like_targets(docs: DataFrame, targets: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Per document: doc_id, n_features, weight, score and rank (null if not drawn).

    Of the documents with at least ``min_words`` words, ``percent`` of 100 (rounded down) with the
    highest scores are drawn; ties go to the smaller doc_id, then to the row read first, and rows
    without an id come last.  Null and empty texts have no features and weight 0, and so do all
    texts if there are no targets and no words.  Other columns play no part.  A text is one unit of
    memory, about twenty times its length.
    """
    exchange.checkpoint_root(docs.sparkSession)
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = (
        text_weights(docs, bucket_gains(docs, targets))
        .withColumn("score", F.col("weight") + noise)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    order = [-F.col("score"), F.col("doc_id").isNull().cast("int"), F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType)), F.col("row")]
    able = F.col("n_words") >= min_words
    last = nth_key(scored.where(able).select(_key(order).alias("key")).select("key.*"), scored.where(able).count() * percent // 100)
    drawn = F.lit(False)
    if last is not None:
        types = scored.select(_key(order).alias("key")).schema["key"].dataType
        drawn = able & (_key(order) <= _key(F.lit(value).cast(field.dataType) for value, field in zip(last, types, strict=True)))
    ranked = running_totals(scored.where(drawn).withColumn("one", F.lit(1)), order, "one")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, (F.col("before") + 1).cast("long").alias("rank")).unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
