"""Benchmark items inside long documents: size-partitioned MinHash search, then exact containment.

MinHash compares sets of like size, but an item may be a few sentences in a
book.  So items are partitioned by size, and for each size class every document
is cut into blocks as large as the class's largest items; an item copied there
lies in two neighbouring blocks.  With 80% of its runs there, it makes up at least a
fifth of them, so each of ``PERMUTATIONS`` minima agrees in one of the two blocks
with that chance or more, and fewer than one item in a million agrees in none.  What
agrees is verified: the share of the item's distinct word runs that the whole
document holds.

Items reach the tasks in blocks of bounded size; more items mean more passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm import exchange
from tablegate.llm.words import mix, shingle_sets, slices, windows, word_hashes

PERMUTATIONS = 64
ITEM_BLOCK_BYTES = 8 << 20
_MASKS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS = mix(np.arange(1001, 1001 + PERMUTATIONS, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _minima(runs: np.ndarray, starts: np.ndarray, turn: int) -> np.ndarray:
    """The smallest value of each block under one permutation."""
    return np.minimum.reduceat((runs ^ _MASKS[turn]) * _FACTORS[turn], starts)


class _Items:
    """Items of one run width, by size class: sets, and their minima under every permutation."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], width: int):
        self.ids, self.sets, self.width = ids, sets, width
        sizes = np.array([len(s) for s in sets])
        self.classes = np.maximum(3, np.ceil(np.log2(sizes)).astype(int))
        starts, runs = np.cumsum(sizes) - sizes, (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        self.minima = [_minima(runs, starts, turn) for turn in range(PERMUTATIONS)]
        self.tables = {}
        for size in np.unique(self.classes):
            own = np.flatnonzero(self.classes == size)
            for turn in range(PERMUTATIONS):
                order = np.argsort(self.minima[turn][own])
                self.tables[int(size), turn] = self.minima[turn][own][order], own[order]

    def candidates(self, runs: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int]]:
        """(document, item) pairs that agree in a minimum; a document's runs lie between first and last."""
        smallest = int(self.classes.min())
        held = np.flatnonzero(last > first)
        if not len(held):
            return
        blocks = -(-(last[held] - first[held]) // (1 << smallest))
        owner = np.repeat(held, blocks)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = first[owner] + (number << smallest)
        # Runs over the border of two documents lie at the end of a document's last block; they only add candidates.
        short = (runs >> np.uint64(32)).astype(np.uint32)
        found = set()
        for turn in range(PERMUTATIONS):
            least, owners, place = _minima(short, starts, turn), owner, number
            for size in range(smallest, int(self.classes.max()) + 1):
                if size > smallest:
                    even = np.flatnonzero(place % 2 == 0)
                    least = np.minimum.reduceat(least, even)
                    owners, place = owners[even], place[even] // 2
                table = self.tables.get((size, turn))
                if table is not None:
                    values, items = table
                    low = np.searchsorted(values, least, side="left")
                    for block in np.flatnonzero(exchange.among(least, values)):
                        at = low[block]
                        while at < len(values) and values[at] == least[block]:
                            found.add((int(owners[block]), int(items[at])))
                            at += 1
        yield from sorted(found)


def find_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_shared, n_item) for each document that holds ``percent`` of an item's word runs.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Items with fewer
    words than ``width`` count as one run; items and texts without words match
    nothing.  Repeated rows are reported each.
    """
    spark = docs.sparkSession
    items = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, -(-exchange.text_size(items, "text") // ITEM_BLOCK_BYTES))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, n_shared long, n_item long"
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        by_width: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        for item, text in zip(rows["item_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
            if count := len(text.encode().split()):
                ids, sets = by_width.setdefault(min(count, width), ([], []))
                ids.append(item)
                sets.append(next(shingle_sets(pa.array([text]), min(count, width))))
        groups = spark.sparkContext.broadcast([_Items(ids, sets, w) for w, (ids, sets) in by_width.items()])

        def search(batches: Iterable[pa.RecordBatch], groups=groups) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    hashes, bounds = word_hashes(part.column("text"), lower=True)
                    rows, matches = [], []
                    for group in groups.value:
                        runs = windows(hashes, group.width)
                        last = np.maximum(bounds[1:] - group.width + 1, bounds[:-1])
                        own, members = -1, None
                        for row, item in group.candidates(runs, bounds[:-1], last):
                            if row != own:
                                own, members = row, np.sort(runs[bounds[row] : last[row]])
                            wanted = group.sets[item]
                            shared = int(exchange.among(wanted, members).sum())
                            if 100 * shared >= percent * len(wanted):
                                rows.append(row)
                                matches.append((group.ids[item], shared, len(wanted)))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(rows, pa.int64()))]
                        + [pa.array([m[c] for m in matches], pa.int64()) for c in range(3)],
                        names=["doc_id", "item_id", "n_shared", "n_item"],
                    )

        matches = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = matches if found is None else found.unionByName(matches)
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; those without an id stay."""
    found = find_items(docs, items).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["found_id"], "left_anti")
