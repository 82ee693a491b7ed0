"""Approximate nearest neighbours by inner product: one small-world graph per shard.

Vectors are dealt to shards of bounded size.  Each shard gets a hierarchical
navigable small-world graph, stored as flat neighbour arrays.  A search starts among
the few nodes of the top level, walks down, and follows a beam of the best nodes
on the lowest level, for many queries at once.  The shards' results are merged.

Inner products aren't distances: vectors get one more coordinate that makes all
lengths equal, which turns the largest product into the nearest point.  Equal
vectors are one node, however many ids they have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.llm.exchange import checkpoint_root
from tablegate.llm.words import mix

SHARD_VECTORS = 8192
QUERY_BLOCK = 16384
LINKS, NEAR, RANDOM_LINKS = 24, 48, 4
LEVEL_RATIO = 16
BEAM, EXPANDED = 192, 6


def _links(points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Neighbours of each node among ``nodes``: near ones in different directions, who links here, and a few far ones."""
    count = len(nodes)
    width = min(NEAR, count - 1)
    if width < 1:
        return np.repeat(nodes[:, None], LINKS, axis=1).astype(np.int32)
    own, near = points[nodes], np.empty((count, width), dtype=np.int64)
    for at in range(0, count, 1024):
        products = own[at : at + 1024] @ own.T
        products[np.arange(len(products)), np.arange(at, at + len(products))] = -np.inf
        best = np.argpartition(-products, width - 1, axis=1)[:, :width]
        order = np.argsort(-np.take_along_axis(products, best, axis=1), axis=1)
        near[at : at + 1024] = np.take_along_axis(best, order, axis=1)
    half = LINKS // 2
    kept, used = np.repeat(np.arange(count)[:, None], LINKS, axis=1), np.zeros(count, dtype=np.int64)
    for turn in range(width):
        candidate = near[:, turn]
        closeness = np.einsum("nd,nd->n", own, own[candidate])
        between = np.einsum("nkd,nd->nk", own[kept[:, :half]], own[candidate])
        between[np.arange(half) >= used[:, None]] = -np.inf
        take = np.flatnonzero((used < half) & (between.max(axis=1) < closeness))
        kept[take, used[take]] = candidate[take]
        used[take] += 1
    # Links back, while there is room.
    source = np.repeat(np.arange(count), half)
    target = kept[:, :half].ravel()
    real = np.flatnonzero(source != target)
    real = real[np.argsort(target[real], kind="stable")]
    starts = np.searchsorted(target[real], np.arange(count))
    rank = np.arange(len(real)) - starts[target[real]]
    place = used[target[real]] + rank
    fits = place < LINKS - RANDOM_LINKS
    kept[target[real][fits], place[fits]] = source[real][fits]
    far = mix(np.arange(count * RANDOM_LINKS, dtype=np.uint64)) % np.uint64(count)
    kept[:, LINKS - RANDOM_LINKS :] = far.reshape(count, RANDOM_LINKS)
    return nodes[kept].astype(np.int32)


class Graph:
    """Points of equal length and, per level, the nodes and their flat neighbour arrays."""

    def __init__(self, points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.points, self.levels = points, levels

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        squares = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
        points = np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)
        order, levels, count = np.argsort(mix(np.arange(len(vectors), dtype=np.uint64))), [], len(vectors)
        while True:
            nodes = np.sort(order[:count])
            levels.append((nodes.astype(np.int32), _links(points, nodes)))
            if count <= 2 * LEVEL_RATIO:
                return cls(points, levels)
            count //= LEVEL_RATIO

    def search(self, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) pairs: each query's ``count`` best nodes found."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        found = [self._beam(queries[at : at + 256], max(BEAM, 2 * count)) for at in range(0, len(queries), 256)]
        nodes = np.concatenate(found)[:, :count]
        rows, places = np.nonzero(nodes >= 0)
        return rows, nodes[rows, places]

    def _beam(self, queries: np.ndarray, width: int) -> np.ndarray:
        rows = np.arange(len(queries))[:, None]
        start = self.levels[-1][0][np.argsort(-(queries @ self.points[self.levels[-1][0]].T), axis=1)[:, :EXPANDED]]
        for level in range(len(self.levels) - 1, -1, -1):
            nodes, links = self.levels[level]
            place = np.full(len(self.points), -1, dtype=np.int32)
            place[nodes] = np.arange(len(nodes))
            stamp = np.full((len(queries), len(self.points)), -1, dtype=np.int32)
            size = width if level == 0 else 2 * EXPANDED
            beam = np.full((len(queries), size), -1, dtype=np.int64)
            beam[:, : start.shape[1]] = start[:, :size]
            scores = np.where(beam >= 0, np.einsum("qd,qkd->qk", queries, self.points[beam]), -np.inf)
            stamp[rows, start] = 0
            done = beam < 0
            while not done.all():
                # The best nodes not yet followed, a few per query.
                open_scores = np.where(done, -np.inf, scores)
                turn = np.argpartition(-open_scores, EXPANDED - 1, axis=1)[:, :EXPANDED]
                follow = np.take_along_axis(beam, turn, axis=1)
                live = ~np.take_along_axis(done, turn, axis=1)
                np.put_along_axis(done, turn, True, axis=1)
                near = links[place[np.maximum(follow, nodes[0])]]
                near = np.where(live[:, :, None], near, -1).reshape(len(queries), -1).astype(np.int64)
                fresh = (near >= 0) & (stamp[rows, near] < 0)
                marks = np.arange(1, near.shape[1] + 1, dtype=np.int32)[None, :].repeat(len(queries), axis=0)
                row, column = np.nonzero(fresh)
                stamp[row, near[row, column]] = marks[row, column]
                fresh[row, column] = stamp[row, near[row, column]] == marks[row, column]
                row, column = np.nonzero(fresh)
                new = np.full(near.shape, -np.inf, dtype=np.float32)
                new[row, column] = np.einsum("nd,nd->n", queries[row], self.points[near[row, column]])
                beam = np.column_stack([beam, np.where(fresh, near, -1)])
                scores = np.column_stack([scores, new])
                done = np.column_stack([done, ~fresh])
                best = np.argpartition(-scores, size - 1, axis=1)[:, :size]
                beam, scores, done = (np.take_along_axis(x, best, axis=1) for x in (beam, scores, done))
            order = np.argsort(-scores, axis=1, kind="stable")
            start = np.take_along_axis(beam, order, axis=1)
            if level:
                start = start[:, :EXPANDED]
                start = np.where(start < 0, start[:, :1], start)
                # A repeated start would be listed twice.
                for column in range(1, start.shape[1]):
                    again = (start[:, :column] == start[:, column : column + 1]).any(axis=1)
                    start[again, column] = -1
                if (start < 0).any():
                    start = start[:, :1]
        return start


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, dimensions)


def _usable(vectors: DataFrame) -> DataFrame:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", "embedding", F.size("embedding").cast("long").alias("dimensions"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """For each query (vec_id, embedding): query_id, rank from 1, vec_id and score, nearest first.

    The score is the inner product in double precision; ties go to the smaller
    vec_id.  A row with the query's own id is no candidate.  Vectors that are null, zero
    or hold a null or non-finite number take no part; only vectors of the same
    number of dimensions are compared.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vectors, queries = _usable(vectors), _usable(queries)
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(shards)))

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        dimensions = key[0].as_py()
        rows = rows.sort_by("vec_id")
        matrix = _matrix(rows["embedding"], dimensions) + np.float32(0)  # -0.0 equals 0.0
        whole = np.ascontiguousarray(matrix).view(np.dtype((np.void, 4 * dimensions))).ravel()
        _, first, node = np.unique(whole, return_index=True, return_inverse=True)
        graph = Graph.build(matrix[first])
        order = np.argsort(node, kind="stable")
        ids = rows["vec_id"].to_numpy().astype(np.int64)[order]
        # More copies of a vector than can be asked for are never returned.
        rank = np.arange(len(node)) - np.searchsorted(node[order], node[order])
        ids, node = ids[rank <= count], node[order][rank <= count].astype(np.int64)
        parts = [graph.points, ids, node] + [array for level in graph.levels for array in level]
        return pa.table({"dimensions": [dimensions], "shard": [key[1].as_py()], "graph": [[np.ascontiguousarray(p).tobytes() for p in parts]]})

    graphs = dealt.groupBy("dimensions", "shard").applyInArrow(build, "dimensions long, shard long, graph array<binary>").checkpoint()

    def search(key: tuple[pa.Scalar, ...], stored: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not stored.num_rows or not asked.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        dimensions, parts = key[0].as_py(), stored["graph"][0].as_py()
        points = np.frombuffer(parts[0], dtype=np.float32).reshape(-1, dimensions + 1)
        ids, node = (np.frombuffer(part, dtype=np.int64) for part in parts[1:3])
        flat = [np.frombuffer(part, dtype=np.int32) for part in parts[3:]]
        graph = Graph(points, [(nodes, links.reshape(-1, LINKS)) for nodes, links in zip(flat[::2], flat[1::2], strict=True)])
        matrix, own = _matrix(asked["embedding"], dimensions), asked["vec_id"].to_numpy().astype(np.int64)
        row, found = graph.search(matrix, count + 1)
        scores = np.einsum("nd,nd->n", matrix[row].astype(np.float64), points[found, :-1].astype(np.float64))
        # Each node stands for all ids of its vector.
        start, end = np.searchsorted(node, found), np.searchsorted(node, found, side="right")
        copies = end - start
        place = np.arange(copies.sum()) + np.repeat(start - (np.cumsum(copies) - copies), copies)
        row, scores, found = np.repeat(row, copies), np.repeat(scores, copies), ids[place]
        other = found != own[row]
        row, scores, found = row[other], scores[other], found[other]
        order = np.lexsort((found, -scores, row))
        rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        order = order[rank < count]
        return pa.table([own[row[order]], found[order], scores[order]], names)

    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", each(shards))
    keys = ["dimensions", "shard", "block"]
    found = graphs.withColumn("block", each(blocks)).groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    ranked = found.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
