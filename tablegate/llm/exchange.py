"""Moving hashed keys between tasks as packed arrays.

Operators on all words or shingles of a corpus send one row per task and hash
bucket, with numpy arrays as binary columns, instead of one row per word.  The
number of buckets follows the amount of data, so a bucket stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators.identity import linked_components
from tablegate.session import checkpoint_root

#: Bytes of sets compared in one task; larger families are compared block against block.
FAMILY_BYTES = 32 << 20
#: Cells of the frequency table, a fixed 1 MB whatever the corpus size.
CELL_BITS = 18
_CELLS_PER_ROW = 1024


def text_size(docs: DataFrame, column: str) -> int:
    """Bytes of all texts of a column."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def group_count(spark: SparkSession, size: int, group_size: int) -> int:
    """Groups needed so that each holds about ``group_size``; at least one per shuffle partition."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // group_size))


def pack(bucket: np.ndarray, columns: dict[str, np.ndarray], **constants: int) -> pa.RecordBatch | None:
    """One row per bucket, each column holding its entries' bytes in their present order."""
    if not len(bucket):
        return None
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    ends = np.append(starts[1:], len(bucket))
    packed: dict[str, pa.Array] = {"bucket": pa.array(bucket[starts].astype(np.int64))}
    for name, value in constants.items():
        packed[name] = pa.array(np.full(len(starts), value, dtype=np.int64))
    for name, values in columns.items():
        values = np.ascontiguousarray(values[order])
        width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
        offsets = np.append(starts * width, ends[-1] * width).astype(np.int32)
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    return pa.RecordBatch.from_pydict(packed)


def unpack(column: pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """All entries of a packed binary column, row after row."""
    parts = [np.frombuffer(value.as_buffer(), dtype=dtype) for value in column if value.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=dtype)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values."""
    if not len(values):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return starts, np.append(starts[1:], len(values))


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def cells(values: np.ndarray) -> np.ndarray:
    """The frequency cell of each 64-bit hash."""
    return (values >> np.uint64(64 - CELL_BITS)).astype(np.int64)


COUNT_ROWS = "row string, counts binary"


def count_rows(parts: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Named arrays of counts as rows."""
    return pa.RecordBatch.from_arrays(
        [pa.array(list(parts), pa.string()), pa.array([part.tobytes() for part in parts.values()], pa.binary())],
        names=["row", "counts"],
    )


def add_counts(rows: DataFrame) -> DataFrame:
    """Sum the arrays of each name."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[row] = total.get(row, 0) + np.frombuffer(part.as_buffer(), dtype=np.int64)
        yield count_rows(total)

    return rows.repartition(8, "row").mapInArrow(add, COUNT_ROWS)


def frequency_cells(docs: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How often the corpus has hashes of each cell: a table of fixed size.

    It orders keys by rarity.  Any order gives right results in a prefix
    filter; a good one keeps frequent keys out of the prefixes.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for values in hashes(batch):
                total += np.bincount(cells(values), minlength=1 << CELL_BITS)
        yield count_rows({str(row): part for row, part in enumerate(total.reshape(-1, _CELLS_PER_ROW)) if part.any()})

    table = np.zeros((1 << CELL_BITS) // _CELLS_PER_ROW * _CELLS_PER_ROW, dtype=np.int64).reshape(-1, _CELLS_PER_ROW)
    for row, part in add_counts(docs.mapInArrow(count, COUNT_ROWS)).collect():
        table[int(row)] = np.frombuffer(part, dtype=np.int64)
    return table.reshape(-1)


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever chains of near pairs connect, at most ``count`` - 1.

    ``near(x, others)`` says which of the others are near x.  Members that are
    connected already are not compared again.
    """
    left, ones, others = np.arange(count), [], []
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            member = waiting.pop()
            hit = near(member, left)
            if hit.any():
                found, left = left[hit], left[~hit]
                waiting.extend(found)
                ones.append(np.full(len(found), member))
                others.append(found)
    none = np.zeros(0, dtype=np.int64)
    return (np.concatenate(ones), np.concatenate(others)) if ones else (none, none)


def pairs_within(starts: np.ndarray, ends: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of places within runs of up to ``most`` entries, as arrays, one distance at a time."""
    small = ends - starts <= most
    lengths = (ends - starts)[small]
    places = np.repeat(starts[small] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    yield from pairs_up_to(places, np.repeat(ends[small], lengths))


def pairs_up_to(places: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs each place with all that follow it before its ``last``, one distance at a time."""
    distance = 1
    while True:
        inside = places + distance < last
        places, last = places[inside], last[inside]
        if not len(places):
            return
        yield places, places + distance
        distance += 1


def stars(ones: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same names as the given ones, each to the smallest of its component."""
    names, ends = np.unique(np.concatenate([ones, others]), return_inverse=True)
    a, b = ends[: len(ones)], ends[len(ones) :]
    label = np.arange(len(names))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            linked = np.flatnonzero(label != np.arange(len(names)))
            return names[linked], names[label[linked]]
        label = new


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the links (a, b); the component is its smallest node."""
    checkpoint_root(links.sparkSession)
    return linked_components(links)


def membership_bits(keys: DataFrame, column: str) -> np.ndarray:
    """A fixed bitmap (1 MB) of which key hashes occur; it may only say yes too often."""
    place = F.shiftrightunsigned(F.col(column), 64 - 23)
    rows = (
        keys.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("row"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        .collect()
    )
    table = np.zeros((1 << 23) + (1 << 15), dtype=bool)
    for row, bits in rows:
        start = (row - 1) * (1 << 15) + 1 if row else 0
        table[start : start + (1 << 15)] |= np.unpackbits(np.frombuffer(bytes(bits), dtype=np.uint8), bitorder="little").astype(bool)
    return table


def maybe_member(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return bits[(values >> np.uint64(64 - 23)).astype(np.int64)]


def family_blocks(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Lay the sets (node, members) of each family (node, component, bytes) out for comparison.

    A family of more than ``FAMILY_BYTES`` is cut into blocks, and any two
    blocks meet in one group (component, low, high).
    """
    weight = families.groupBy("component").agg(F.sum("bytes").alias("family_bytes"))
    blocks = families.join(weight, "component").select(
        "node", "component", F.greatest(F.lit(1), F.ceil(F.col("family_bytes") / FAMILY_BYTES)).cast("long").alias("blocks")
    )
    placed = sets.join(blocks, "node").withColumn("side", F.pmod(F.xxhash64("node"), "blocks"))
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("side", other).alias("low"), F.greatest("side", other).alias("high")),
    )
    return placed.withColumn("meets", F.explode(meets)).select("component", "meets.low", "meets.high", "side", "node", "members")
