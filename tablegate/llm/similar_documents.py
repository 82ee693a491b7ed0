"""Documents that share most of their word runs, found with an R-tree over count vectors.

A document is the set of its distinct runs of ``width`` words.  Two documents
are linked when 100 * |intersection| >= ``percent`` * |union|.  The search is
exact:

1. Runs are ordered by rarity.  Linked sets share one of their rarest runs
   (prefix filter), so each set is sent to the groups of those runs only.
2. A set is also a point: runs are hashed into groups and counted.  Sets are
   classed by size, as larger ones need more groups to be told apart.
   The sum of the coordinate minima of two points bounds the sets' overlap.
   An R-tree over the points finds the neighbours that the bound allows; a
   group passes on as many links as connect them, never all its pairs.
3. What these links connect is a family.  Within a family the same tree
   proposes pairs, and whole sets decide.

Equal sets travel once, so thousands of copies count as one point.  Sets and
runs are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm import exchange
from tablegate.llm.words import mix, shingle_sets, slices, windows, word_hashes

#: Sets of fewer runs are in the first size class; each further class reaches four times as far.
SMALL = 512
LEAF = 32


def size_class(runs: int) -> int:
    return max(0, (runs // SMALL).bit_length() + 1) // 2


def group_number(number: int, percent: int) -> int:
    """Groups of a point in a size class, a power of two.

    Points of unrelated sets of n runs differ by about 1.13 * sqrt(n * groups), give or take
    0.85 * sqrt(n).  With four times that to spare, it is more than linked sets can differ by.
    With fewer groups chance links join most of a large corpus into one family.
    """
    root = math.sqrt(SMALL << 2 * number)
    least = ((2 * (100 - percent) / (100 + percent) * root + 4 * 0.85) / 1.13) ** 2
    return 1 << math.ceil(math.log2(least))


class CountTree:
    """An R-tree over count vectors: boxes of ``LEAF`` points, and boxes of ``LEAF`` boxes.

    Points are packed by splitting at the median of the widest coordinate.
    A box keeps the largest count of each coordinate and its smallest set.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent = percent
        self.order = self._packed(np.column_stack([points, sizes]))
        self.points, self.sizes = points[self.order].astype(np.int32), sizes[self.order]
        starts = np.arange(0, len(sizes), LEAF)
        self.leaf_most, self.leaf_least = np.maximum.reduceat(self.points, starts), np.minimum.reduceat(self.sizes, starts)
        tops = np.arange(0, len(starts), LEAF)
        self.top_most, self.top_least = np.maximum.reduceat(self.leaf_most, tops), np.minimum.reduceat(self.leaf_least, tops)

    @staticmethod
    def _packed(points: np.ndarray) -> np.ndarray:
        done, waiting = [], [np.arange(len(points))]
        while waiting:
            part = waiting.pop()
            if len(part) <= LEAF:
                done.append(part)
                continue
            widest = np.ptp(points[part], axis=0).argmax()
            half = -(-len(part) // (2 * LEAF)) * LEAF
            part = part[np.argpartition(points[part, widest], half - 1)]
            waiting += [part[half:], part[:half]]
        return np.concatenate(done)

    def _reach(self, most: np.ndarray, least: np.ndarray, point: np.ndarray, size: int) -> np.ndarray:
        """Which boxes or points can hold enough of a set: the overlap needed grows with their size."""
        bound = np.minimum(most, point).sum(axis=1)
        return (100 + self.percent) * bound >= self.percent * (least + size)

    def near(self, point: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the points whose sets may be linked to a set."""
        tops = np.flatnonzero(self._reach(self.top_most, self.top_least, point, size))
        leaves = (tops[:, None] * LEAF + np.arange(LEAF)).ravel()
        leaves = leaves[leaves < len(self.leaf_least)]
        leaves = leaves[self._reach(self.leaf_most[leaves], self.leaf_least[leaves], point, size)]
        found = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        found = found[found < len(self.sizes)]
        return self.order[found[self._reach(self.points[found], self.sizes[found], point, size)]]


def connect(
    points: np.ndarray, sizes: np.ndarray, percent: int, decide: Callable[[int, np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Links between members that the bound allows, or that ``decide`` confirms."""
    tree = CountTree(points, sizes, percent)
    points = points.astype(np.int32)

    def near(member: int, others: np.ndarray) -> np.ndarray:
        allowed = np.zeros(len(sizes), dtype=bool)
        allowed[tree.near(points[member], sizes[member])] = True
        hit = allowed[others]
        if decide is not None and hit.any():
            hit[hit] = decide(member, others[hit])
        return hit

    return exchange.spanning_links(len(sizes), near)


def fingerprint(members: np.ndarray) -> int:
    """One hash for a set of hashes, whatever their order."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([members.sum() + np.uint64(len(members))], dtype=np.uint64))[0].astype(np.int64))


def count_vector(members: np.ndarray, groups: int) -> np.ndarray:
    return np.bincount((members & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint32)


def set_table(docs: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """Each document's set: its fingerprint (null if empty) and size."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [(fingerprint(s), len(s)) if len(s) else (None, 0) for s in shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([f for f, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())],
                    names=["doc_id", "set_id", "n_shingles"],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        sets, f"doc_id {id_type}, set_id long, n_shingles long"
    )


def _class_buckets(sets: DataFrame, size: int) -> dict[int, int]:
    """Buckets of each size class, by its share of all runs: a point goes to many buckets of its class."""
    bits = F.length(F.bin("n_shingles")).alias("bits")
    runs: dict[int, int] = {}
    for length, held in sets.where("n_shingles > 0").groupBy(bits).agg(F.sum("n_shingles")).collect():
        number = size_class(1 << length - 1)
        runs[number] = runs.get(number, 0) + held
    buckets = exchange.group_count(sets.sparkSession, size, 8 << 20)
    return {number: -(-buckets * held // sum(runs.values())) for number, held in runs.items()}


def _family_links(texts: DataFrame, buckets: dict[int, int], width: int, percent: int) -> DataFrame:
    """Links (a, b) between set fingerprints that the count vectors allow; ``buckets`` has a number for each size class."""

    def all_runs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch, "text"):
            yield windows(word_hashes(part.column("text"), lower=True)[0], width)

    spark = texts.sparkSession
    frequency = spark.sparkContext.broadcast(exchange.frequency_cells(texts, all_runs))

    def packed_class(sets: dict[int, tuple[np.ndarray, np.ndarray]], number: int) -> pa.RecordBatch:
        """Rare runs by bucket; a set's name, size and point go to each of its buckets once."""
        keys = np.concatenate([rare for rare, _ in sets.values()])
        owner = np.repeat(np.arange(len(sets)), [len(rare) for rare, _ in sets.values()])
        bucket, groups = (keys % np.uint64(buckets[number])).astype(np.int64), group_number(number, percent)
        order = np.lexsort((owner, bucket))
        keys, owner, bucket = keys[order], owner[order], bucket[order]
        starts, ends = exchange.runs(bucket * len(sets) + owner)
        names, held = np.fromiter(sets, dtype=np.int64, count=len(sets)), owner[starts]
        points = np.array([count_vector(members, groups) for _, members in sets.values()])
        kind = np.min_scalar_type(points.max())
        sizes = np.array([len(members) for _, members in sets.values()], dtype=np.int64)
        owners = exchange.pack(
            bucket[starts],
            {"names": names[held], "sizes": sizes[held], "many": ends - starts, "points": points[held].astype(kind)},
            groups=groups,
            point_bytes=kind.itemsize,
        )
        return owners.append_column("keys", exchange.pack(bucket, {"keys": keys}).column("keys"))

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequency.value
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                classes, seen = {number: {} for number in buckets}, set()
                for members in shingle_sets(part.column("text"), width):
                    name = fingerprint(members) if len(members) else None
                    if name is None or name in seen:
                        continue
                    seen.add(name)
                    least = -(-percent * len(members) // 100)
                    rare = members[np.lexsort((members, counts[exchange.cells(members)]))[: len(members) - least + 1]]
                    # Two sets meet in the class of the larger one.
                    for number in range(size_class(len(members)), size_class(100 * len(members) // percent) + 1):
                        if number in classes:
                            classes[number][name] = rare, members
                for number, held in classes.items():
                    if held:
                        yield packed_class(held, number)

    def meet(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        points = np.concatenate(
            [
                np.frombuffer(row.as_buffer(), dtype=f"u{size.as_py()}").reshape(-1, key[1].as_py())
                for row, size in zip(group["points"], group["point_bytes"], strict=True)
            ]
        )
        keys = exchange.unpack(group["keys"], np.int64)
        place = np.repeat(np.arange(len(points)), exchange.unpack(group["many"], np.int64))
        names, sizes = exchange.unpack(group["names"], np.int64)[place], exchange.unpack(group["sizes"], np.int64)[place]
        order = np.lexsort((names, keys))
        again = np.concatenate(([False], (np.diff(keys[order]) == 0) & (np.diff(names[order]) == 0)))
        order = order[~again]
        keys, names, sizes, place = keys[order], names[order], sizes[order], place[order]
        starts, ends = exchange.runs(keys)
        ones, others = [], []
        # A group that fits one leaf needs no tree above it.
        for a, b in exchange.pairs_within(starts, ends, LEAF):
            bound = np.concatenate(
                [np.minimum(points[place[a[at : at + 65536]]], points[place[b[at : at + 65536]]]).sum(axis=1) for at in range(0, len(a), 65536)]
            )
            hit = (100 + percent) * bound >= percent * (sizes[a] + sizes[b])
            ones.append(names[a[hit]])
            others.append(names[b[hit]])
        seen = set()
        for start, end in zip(starts[ends - starts > LEAF], ends[ends - starts > LEAF], strict=True):
            held = names[start:end]
            if held.tobytes() not in seen:
                seen.add(held.tobytes())
                a, b = connect(points[place[start:end]], sizes[start:end], percent)
                ones.append(held[a])
                others.append(held[b])
        a, b = exchange.stars(np.concatenate([names[:0], *ones]), np.concatenate([names[:0], *others]))
        return pa.table({"a": a, "b": b})

    packed = texts.mapInArrow(
        prefixes, "bucket long, groups long, point_bytes long, names binary, sizes binary, many binary, points binary, keys binary"
    )
    return packed.groupBy("bucket", "groups").applyInArrow(meet, "a long, b long")


def _true_links(texts: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) within families that the whole sets confirm."""
    spark = texts.sparkSession
    wanted = spark.sparkContext.broadcast(exchange.membership_bits(families, "node"))

    def whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            for part in slices(batch, "text"):
                found = {fingerprint(s): s for s in shingle_sets(part.column("text"), width) if len(s)}
                names = np.fromiter(found, dtype=np.int64, count=len(found))
                kept = names[exchange.maybe_member(names.view(np.uint64), bits)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kept), pa.array([found[n].tobytes() for n in kept.tolist()], pa.binary())], names=["node", "members"]
                )

    def compare(group: pa.Table) -> pa.Table:
        found = dict(zip(group["node"].to_pylist(), zip(group["side"].to_pylist(), group["members"], strict=True), strict=True))
        names = np.fromiter(found, dtype=np.int64, count=len(found))
        sets = [np.frombuffer(members.as_buffer(), dtype=np.uint64) for _, members in found.values()]
        sizes = np.array([len(s) for s in sets], dtype=np.int64)

        def decide(member: int, others: np.ndarray) -> np.ndarray:
            shared = np.add.reduceat(
                exchange.among(np.concatenate([sets[x] for x in others]), sets[member]).astype(np.int64),
                np.concatenate(([0], np.cumsum(sizes[others])[:-1])),
            )
            return 100 * shared >= percent * (sizes[others] + sizes[member] - shared)

        groups = group_number(size_class(int(sizes.max())), percent)
        a, b = connect(np.array([count_vector(s, groups) for s in sets]), sizes, percent, decide)
        return pa.table({"a": names[a], "b": names[b]})

    sets = texts.mapInArrow(whole_sets, "node long, members binary")
    paired = exchange.family_blocks(sets, families.withColumn("bytes", 8 * F.col("n_shingles")))
    return paired.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def similar_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3, percent: int = 90
) -> DataFrame:
    """Per document: doc_id, n_shingles (set size) and component_id.

    The component is the smallest id reachable by links, the document's own
    included.  Documents without words are linked with nothing.  Ties, repeated
    rows and null ids are kept: every row comes back, and a null id never names
    a component that has another id.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    size = exchange.text_size(docs, text_column)
    exchange.checkpoint_root(docs.sparkSession)
    sets = set_table(docs, id_column, text_column, width).checkpoint()
    loose = exchange.components(_family_links(texts, _class_buckets(sets, size), width, percent))
    sizes = sets.where("set_id is not null").select(F.col("set_id").alias("node"), "n_shingles").distinct()
    families = loose.join(sizes, "node").checkpoint()
    linked = exchange.components(_true_links(texts, families, width, percent))
    named = sets.join(linked, sets["set_id"] == linked["node"], "left").withColumn("class", F.coalesce("component", "set_id"))
    smallest = named.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group, the rows with its smallest doc_id stay, once.

    Documents without an id or without words stay.
    """
    groups = similar_components(docs, width=width, percent=percent)
    dropped = groups.where("component_id < doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
