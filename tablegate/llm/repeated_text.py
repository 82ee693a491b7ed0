"""Removal of passages that repeat across documents, by level-wise doubling.

A passage is ``length`` consecutive words.  Long windows are too many to
compare everywhere, so the search climbs from shorter ones: only where a short
window repeats can one of up to twice its length repeat.

1. Every ``length`` window is represented by the smallest hash among the
   windows of half its length inside it, which is the same in every copy.
   About a quarter of the short windows are chosen this way.
2. Windows whose representative occurs once in the corpus are given up.  The
   others are extended to the next length, at most double, and compared again.
3. A word goes when a full window covering it also starts in a document with a
   smaller id.  Windows are judged on the input, not on what is left.

Texts are shuffled once into parts of bounded size; each level reads that same
shuffle.  A part asks about each distinct window once, so a passage that a third
of all documents share costs one entry per part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm import exchange
from tablegate.llm.words import mix, text_buffers, windows, word_hashes

PART_BYTES = 16 << 20
#: No level starts with shorter windows than this, unless full windows are shorter.
SHORTEST = 6
_CHECK = np.uint64(0xD6E8FEB86659FD93)


def levels(length: int) -> list[int]:
    """Window lengths from the first level to ``length``; each is at most twice the one before."""
    found = [length]
    while found[0] >= 2 * SHORTEST:
        found.insert(0, -(-found[0] // 2))
    return found


class _Part:
    """The texts of one part: ids, word hashes and the positions where full windows start."""

    def __init__(self, rows: pa.Table, length: int):
        rows = rows.sort_by("doc_id")
        self.ids, self.texts, self.length = rows["doc_id"], rows["text"], length
        self.hashes, self.bounds = word_hashes(self.texts)
        counts = np.diff(self.bounds)
        # Rows without an id come last and take no part.
        counts[len(self.ids) - self.ids.null_count :] = 0
        starts = np.repeat(self.bounds[:-1], np.maximum(counts - length + 1, 0))
        ends = np.cumsum(np.maximum(counts - length + 1, 0))
        within = np.arange(len(starts)) - np.repeat(ends - np.maximum(counts - length + 1, 0), np.maximum(counts - length + 1, 0))
        self.starts = starts + within
        known = self.ids.fill_null(0).to_numpy().astype(np.int64)
        self.owners = np.repeat(known, np.maximum(counts - length + 1, 0))

    def representative(self, short: int) -> np.ndarray:
        """For each full window, the smallest hash of the windows of ``short`` words inside it."""
        inside = windows(self.hashes, short)
        smallest = inside[self.starts].copy()
        for step in range(1, self.length - short + 1):
            np.minimum(smallest, inside[self.starts + step], out=smallest)
        return smallest


def _candidates(part: _Part, level: int, repeated: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes at a level, where each occurs first, and whether several ids hold it."""
    sizes = levels(part.length)
    alive = np.arange(len(part.starts))
    if repeated is not None:
        alive = np.flatnonzero(exchange.among(part.representative(sizes[level - 1]), repeated))
    last = level == len(sizes) - 1
    hashes = windows(part.hashes, part.length)[part.starts[alive]] if last else part.representative(sizes[level])[alive]
    order = np.argsort(hashes, kind="stable")
    starts, ends = exchange.runs(hashes[order])
    first = alive[order[starts]]
    return hashes[order[starts]], first, part.owners[alive[order[ends - 1]]] > part.owners[first] if len(starts) else np.zeros(0, dtype=bool)


def _ask(level: int, length: int, buckets: int) -> Callable[..., pa.Table]:
    """What a part asks about a level; beyond the first, it knows which shorter windows repeat."""

    def ask(key: tuple[pa.Scalar, ...], rows: pa.Table, replies: pa.Table | None = None) -> pa.Table:
        empty = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("hashes", pa.binary()), ("ids", pa.binary()), ("checks", pa.binary())])
        if not rows.num_rows:
            return empty.empty_table()
        part = _Part(rows, length)
        repeated = np.sort(exchange.unpack(replies["hashes"], np.uint64)) if replies is not None else None
        hashes, first, several = _candidates(part, level, repeated)
        order = np.argsort(first, kind="stable")
        hashes, first, several = hashes[order], first[order], several[order]
        if level == len(levels(length)) - 1:
            # 32 more bits, from another hash of the same words, go with a full window.
            again = windows(mix(part.hashes ^ _CHECK), length)[part.starts[first]].astype(np.uint32)
            ids = part.owners[first]
        else:
            again, ids = np.zeros(0, dtype=np.uint32), several
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        columns = {"hashes": hashes, "ids": ids} | ({"checks": again} if len(again) else {})
        batch = exchange.pack(bucket, columns, part=key[0].as_py())
        if batch is None:
            return empty.empty_table()
        found = pa.Table.from_batches([batch])
        return found if "checks" in columns else found.append_column("checks", pa.nulls(found.num_rows, pa.binary()))

    if level == 0:
        return lambda key, rows: ask(key, rows)
    return lambda key, rows, replies: ask(key, rows, replies)


def _answer(last: bool) -> Callable[[pa.Table], pa.Table]:
    """Tell each part which of its hashes repeat, or, at the last level, start under a smaller id elsewhere."""

    def answer(asked: pa.Table) -> pa.Table:
        counts = np.array([len(row.as_buffer()) // 8 for row in asked["hashes"]], dtype=np.int64)
        hashes, part = exchange.unpack(asked["hashes"], np.uint64), np.repeat(asked["part"].to_numpy(), counts)
        ids = exchange.unpack(asked["ids"], np.int64 if last else np.bool_)
        if last:
            checks = exchange.unpack(asked["checks"], np.uint32)
            order = np.lexsort((ids, checks, hashes))
            new = np.concatenate(([True], (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)))[: len(order)]
            smallest = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else ids
            kept = order[ids[order] > smallest]
        else:
            order = np.argsort(hashes, kind="stable")
            starts, ends = exchange.runs(hashes[order])
            several = (ends - starts > 1) | np.logical_or.reduceat(ids[order], starts) if len(starts) else np.zeros(0, dtype=bool)
            kept = order[np.repeat(several, ends - starts)]
        packed = exchange.pack(part[kept], {"hashes": hashes[kept]})
        if packed is None:
            return pa.schema([("part", pa.int64()), ("hashes", pa.binary())]).empty_table()
        return pa.Table.from_batches([packed]).rename_columns(["part", "hashes"])

    return answer


def _covered(part: _Part, elsewhere: np.ndarray) -> np.ndarray:
    """Which words lie in a window that starts in a document with a smaller id."""
    hashes = windows(part.hashes, part.length)[part.starts]
    order = np.argsort(hashes, kind="stable")
    starts, ends = exchange.runs(hashes[order])
    smallest = np.repeat(part.owners[order[starts]], ends - starts) if len(starts) else part.owners[:0]
    gone = np.zeros(len(hashes), dtype=bool)
    gone[order] = part.owners[order] > smallest
    gone |= exchange.among(hashes, elsewhere)
    change = np.zeros(len(part.hashes) + part.length + 1, dtype=np.int64)
    np.add.at(change, part.starts[gone], 1)
    np.add.at(change, part.starts[gone] + part.length, -1)
    return np.cumsum(change)[: len(part.hashes)] > 0


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_text and kept_sha256.

    Kept words are joined by one space; a text without words gives ''.  Rows
    without an id keep all their words and remove nothing elsewhere.  Repeated
    rows of one id are treated alike and don't remove each other.
    """
    spark = docs.sparkSession
    size = exchange.text_size(docs, text_column)
    parts, buckets = exchange.group_count(spark, size, PART_BYTES), exchange.group_count(spark, size, PART_BYTES)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))
    asked_columns = "bucket long, part long, hashes binary, ids binary, checks binary"
    replies = None
    for level in range(len(levels(length))):
        ask = _ask(level, length, buckets)
        groups = texts.groupBy("part")
        if replies is None:
            asked = groups.applyInArrow(ask, asked_columns)
        else:
            asked = groups.cogroup(replies.groupBy("part")).applyInArrow(ask, asked_columns)
        replies = asked.groupBy("bucket").applyInArrow(_answer(level == len(levels(length)) - 1), "part long, hashes binary")

    def cut(rows: pa.Table, replied: pa.Table) -> pa.Table:
        names = ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"]
        if not rows.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())], names)
        part = _Part(rows, length)
        gone = _covered(part, np.sort(exchange.unpack(replied["hashes"], np.uint64)))
        data, offsets = text_buffers(part.texts)
        texts, digests, removed = [], [], []
        for row in range(len(part.ids)):
            words = data[offsets[row] : offsets[row + 1]].tobytes().split()
            dropped = gone[part.bounds[row] : part.bounds[row + 1]]
            removed.append(int(dropped.sum()))
            if removed[-1]:
                words = [words[at] for at in np.flatnonzero(~dropped)]
            texts.append(b" ".join(words))
            digests.append(hashlib.sha256(texts[-1]).hexdigest())
        counts = pa.array(np.diff(part.bounds))
        return pa.table([part.ids, counts, pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests)], names)

    return texts.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
