"""Removal of lines that repeat an earlier line, exactly or nearly.

A line is the set of its distinct lower-cased words, however few; lines without
words, or with fewer than ``min_words``, are left alone.  A line goes when an earlier line (by doc_id, then
position) has a Jaccard similarity of ``percent`` / 100 or more with it.  The
join is exact:

1. Words are ordered by rarity.  Similar lines share one of their rarest words
   (prefix filter).  Each distinct line is sent to the groups of those words,
   where sizes (length filter), the word's places in both orders (positional
   filter) and a 256-bit parity mark of all words rule out nearly all pairs.  A group passes on as many links as connect what
   is left, never all its pairs.
2. What these links connect is a family.  Whole sets are compared within it, from
   the earliest line on.  A line that has met an earlier match asks for no other, but
   still counts as the earlier line of those after it.

Equal sets travel once per task, so a line on a third of all pages is one entry.
Sets are known by 64-bit hashes, words within a line by 36 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm import exchange
from tablegate.llm.words import hash_words, mix, slices, text_buffers, word_hashes

WORD_BITS, RARITY_BITS = np.uint64(36), 7
#: Groups up to this size compare their pairs outright, within the task: whole sets, and lines by their marks.
SMALL_GROUP, SMALL_MARKED_GROUP = 256, 2048
#: More links than this are reduced to those that connect the same lines.
LINKS_AT_ONCE = 1 << 21
#: Words of 64 bits in a line's parity mark.
MARK_WORDS = 4
_PLACE = np.dtype([("size", "<i4"), ("place", "<i4"), ("mark", "<u8", (MARK_WORDS,))])
LINES_AT_ONCE = 1 << (64 - 36 - RARITY_BITS)


def _marks(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Parity marks of the sets that begin at these places.

    Each word flips one bit, so marks differ in no more bits than sets in words.
    """
    place, bits = (tokens >> np.uint64(6)) & np.uint64(MARK_WORDS - 1), np.uint64(1) << (tokens & np.uint64(63))
    if not len(starts):
        return np.zeros((0, MARK_WORDS), dtype=np.uint64)
    return np.column_stack([np.bitwise_xor.reduceat(np.where(place == word, bits, np.uint64(0)), starts) for word in range(MARK_WORDS)])


class _Lines:
    """Lines with enough words: row and number, and their words from rare to frequent."""

    def __init__(self, texts: pa.Array, rarity: np.ndarray, min_words: int):
        data, offsets = text_buffers(texts)
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.unique(np.concatenate([offsets[:-1], breaks]))
        starts = starts[starts < len(data)]
        words, bounds = hash_words(data, np.append(starts, len(data)), lower=True)
        counts = np.diff(bounds)
        kept = np.flatnonzero(counts >= min_words)
        row = np.searchsorted(offsets, starts[kept], side="right") - 1
        number = np.searchsorted(breaks, starts[kept], side="right") - np.searchsorted(breaks, offsets[row], side="right")
        tokens, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for at in range(0, len(kept), LINES_AT_ONCE):
            some = kept[at : at + LINES_AT_ONCE]
            line = np.repeat(np.arange(len(some)), counts[some])
            place = np.repeat(bounds[some] - np.concatenate(([0], np.cumsum(counts[some])[:-1])), counts[some]) + np.arange(len(line))
            found = words[place]
            keys = (line.astype(np.uint64) << np.uint64(RARITY_BITS)) | rarity[exchange.cells(found)]
            keys = np.sort((keys << WORD_BITS) | (found & np.uint64((1 << 36) - 1)))
            keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
            sizes.append(np.bincount((keys >> np.uint64(36 + RARITY_BITS)).astype(np.int64), minlength=len(some)))
            tokens.append(keys & np.uint64((1 << (36 + RARITY_BITS)) - 1))
        tokens, sizes = np.concatenate(tokens), np.concatenate(sizes)
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64) if len(sizes) else sizes
        sums = np.add.reduceat(mix(tokens), starts) if len(sizes) else tokens
        enough = sizes >= min_words
        self.marks = _marks(tokens, starts)[enough]
        self.rows, self.numbers, self.sizes, self.starts = row[enough], number[enough], sizes[enough], starts[enough]
        self.tokens, self.names = tokens, mix(sums + sizes.astype(np.uint64))[enough].view(np.int64)

    def distinct(self) -> np.ndarray:
        """One line for each distinct set."""
        return np.unique(self.names, return_index=True)[1]


def _rarity(texts: DataFrame) -> np.ndarray:
    """A rarity class (0: rarest) for every frequency cell."""

    def all_words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch, "text"):
            yield word_hashes(part.column("text"), lower=True)[0]

    counts = exchange.frequency_cells(texts, all_words)
    return np.minimum(3 * np.log2(counts + 1), (1 << RARITY_BITS) - 1).astype(np.uint64)


class _Held:
    """Lines that are held under one of their words: sizes, the word's places, and parity marks."""

    def __init__(self, percent: int, sizes: np.ndarray, places: np.ndarray, marks: np.ndarray):
        self.percent, self.sizes, self.places, self.marks = percent, sizes.astype(np.int64), places.astype(np.int64), marks
        self.rest = self.sizes - self.places

    def may_match(self, ones: np.ndarray | int, others: np.ndarray) -> np.ndarray:
        """Which of these pairs pass the length, positional and parity filters, the cheap ones first.

        The lines of a pair share the word that they are held under; ``ones`` may be a single line.
        """
        sizes = self.sizes[ones] + self.sizes[others]
        most = np.minimum(self.places[ones], self.places[others]) + np.minimum(self.rest[ones], self.rest[others])
        hit = np.flatnonzero((100 + self.percent) * most >= self.percent * sizes)
        marks = self.marks[ones if np.ndim(ones) == 0 else ones[hit]] ^ self.marks[others[hit]]
        apart = np.bitwise_count(marks).sum(axis=-1, dtype=np.int64)
        return hit[(100 + self.percent) * apart <= (100 - self.percent) * sizes[hit]]


def repeated_lines(docs: DataFrame, percent: int, min_words: int) -> DataFrame:
    """(text_key, line_no) of every line that matches an earlier one; ``docs`` has doc_id, text, text_key."""
    spark = docs.sparkSession
    texts = docs.select("text")
    rarity = spark.sparkContext.broadcast(_rarity(texts))
    buckets = exchange.group_count(spark, exchange.text_size(docs, "text"), 16 << 20)

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _Lines(part.column("text"), rarity.value, min_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).take(pa.array(found.rows)) for c in ("doc_id", "text_key")]
                    + [pa.array(found.numbers.astype(np.int64)), pa.array(found.names), pa.array(found.sizes.astype(np.int64))],
                    names=["doc_id", "text_key", "line_no", "node", "n_words"],
                )

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                found = _Lines(part.column("text"), rarity.value, min_words)
                one = found.distinct()
                sizes = found.sizes[one]
                lengths = sizes - -(-percent * sizes // 100) + 1
                place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                keys = found.tokens[np.repeat(found.starts[one], lengths) + place]
                packed = exchange.pack(
                    (mix(keys) % np.uint64(buckets)).astype(np.int64),
                    {
                        "keys": keys,
                        "names": np.repeat(found.names[one], lengths),
                        "places": np.rec.fromarrays(
                            [np.repeat(sizes, lengths), place, np.repeat(found.marks[one], lengths, axis=0)], dtype=_PLACE
                        ),
                    },
                )
                if packed is not None:
                    yield packed

    def meet(group: pa.Table) -> pa.Table:
        keys, names = exchange.unpack(group["keys"], np.int64), exchange.unpack(group["names"], np.int64)
        places = exchange.unpack(group["places"], _PLACE)
        # Within a word by size, so that each line only meets those after it whose size can match.
        order = np.lexsort((names, places["size"], keys))
        order = order[np.concatenate(([True], (np.diff(keys[order]) != 0) | (np.diff(names[order]) != 0)))]
        keys, names, places = keys[order], names[order], places[order]
        held = _Held(percent, places["size"], places["place"], places["mark"])
        starts, ends = exchange.runs(keys)
        run, step = np.repeat(np.arange(len(starts)), ends - starts), held.sizes.max() + 1
        longest = np.minimum(100 * held.sizes // percent, step - 1)
        last = np.searchsorted(run * step + held.sizes, run * step + longest, side="right")
        ones, others, links = [], [], 0
        large = ends - starts > SMALL_MARKED_GROUP
        small = np.flatnonzero(~large[run])
        for a, b in exchange.pairs_up_to(small, last[small]):
            hit = held.may_match(a, b)
            ones.append(names[a[hit]])
            others.append(names[b[hit]])
            links += len(hit)
            if links > LINKS_AT_ONCE:
                a, b = exchange.stars(np.concatenate(ones), np.concatenate(others))
                ones, others, links = [a], [b], 0
        shortest = -(-percent * held.sizes // 100)
        first = np.searchsorted(run * step + held.sizes, run * step + shortest)
        for start, end in zip(starts[large], ends[large], strict=True):

            def near(x: int, rest: np.ndarray, start: int = start) -> np.ndarray:
                low, high = np.searchsorted(rest, (first[start + x] - start, last[start + x] - start))
                hit = np.zeros(len(rest), dtype=bool)
                hit[low + held.may_match(start + x, start + rest[low:high])] = True
                return hit

            a, b = exchange.spanning_links(end - start, near)
            ones.append(names[start + a])
            others.append(names[start + b])
        a, b = exchange.stars(np.concatenate([names[:0], *ones]), np.concatenate([names[:0], *others]))
        return pa.table({"a": a, "b": b})

    exchange.checkpoint_root(spark)
    found = docs.where("doc_id is not null").mapInArrow(
        lines, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, line_no long, node long, n_words long"
    ).withColumn("place", F.struct("doc_id", "text_key", "line_no")).drop("doc_id").checkpoint()
    first = found.groupBy("node").agg(F.min("place").alias("first"), F.count("*").alias("copies"), F.first("n_words").alias("n_words"))
    packed = texts.mapInArrow(prefixes, "bucket long, keys binary, names binary, places binary")
    families = exchange.components(packed.groupBy("bucket").applyInArrow(meet, "a long, b long"))
    families = families.join(first, "node").select(
        "node", "component", "first", (8 * F.col("n_words")).alias("bytes")
    ).checkpoint()
    wanted = spark.sparkContext.broadcast(exchange.membership_bits(families, "node"))

    def whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _Lines(part.column("text"), rarity.value, min_words)
                one = found.distinct()
                one = one[exchange.maybe_member(found.names[one].view(np.uint64), wanted.value)]
                sets = [np.sort(found.tokens[found.starts[x] : found.starts[x] + found.sizes[x]]).tobytes() for x in one]
                yield pa.RecordBatch.from_arrays([pa.array(found.names[one]), pa.array(sets, pa.binary())], names=["node", "members"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.take(pa.array(np.unique(group["node"].to_numpy(), return_index=True)[1]))
        group = group.sort_by([("id", "ascending"), ("text_key", "ascending"), ("line_no", "ascending")])
        names, sets = group["node"].to_numpy(), [np.frombuffer(m.as_buffer(), dtype=np.uint64) for m in group["members"]]
        sizes = np.array([len(s) for s in sets])
        starts, members = np.cumsum(sizes) - sizes, np.concatenate(sets)
        marks = _marks(members, starts)

        # The same prefix filter again, now with the sets at hand; tokens sort from rare to frequent.
        lengths = sizes - -(-percent * sizes // 100) + 1
        line = np.repeat(np.arange(len(sizes)), lengths)
        place = np.arange(len(line)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        keys = members[starts[line] + place]
        order = np.lexsort((line, keys))
        keys, line = keys[order], line[order]
        held = _Held(percent, sizes[line], place[order], marks[line])
        first, last = exchange.runs(keys)
        later, earlier, matched = [], [], np.zeros(len(sizes), dtype=bool)

        def confirm(ones: np.ndarray, others: np.ndarray) -> None:
            """Keep the pairs whose whole sets are similar; ``ones`` are the earlier lines."""
            for at in range(0, len(ones), 1 << 14):
                a, b = ones[at : at + (1 << 14)], others[at : at + (1 << 14)]
                ends = np.stack([a, b], axis=1).ravel()
                pair = np.repeat(np.repeat(np.arange(len(a)), 2), sizes[ends])
                token = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[ends]) - sizes[ends], sizes[ends]) + np.repeat(starts[ends], sizes[ends])
                both = np.sort((pair.astype(np.uint64) << np.uint64(36 + RARITY_BITS)) | members[token])
                again = both[1:][both[1:] == both[:-1]] >> np.uint64(36 + RARITY_BITS)
                shared = np.bincount(again.astype(np.int64), minlength=len(a))
                hit = (100 + percent) * shared >= percent * (sizes[a] + sizes[b])
                earlier.append(a[hit])
                later.append(b[hit])
                matched[b[hit]] = True

        for a, b in exchange.pairs_within(first, last, SMALL_GROUP):
            hit = held.may_match(a, b)
            confirm(line[a[hit]], line[b[hit]])
        for start, end in zip(first[last - first > SMALL_GROUP], last[last - first > SMALL_GROUP], strict=True):
            waiting = np.arange(start + 1, end)
            for one in range(start, end - 1):
                waiting = waiting[(waiting > one) & ~matched[line[waiting]]]
                if not len(waiting):
                    break
                hit = waiting[held.may_match(one, waiting)]
                if len(hit):
                    confirm(np.full(len(hit), line[one]), line[hit])
        if later:
            # One earlier match of each line says it all.
            b, a = np.concatenate(later), np.concatenate(earlier)
            order = np.lexsort((a, b))
            b, a = b[order], a[order]
            one, _ = exchange.runs(b)
            later, earlier = [names[b[one]]], [names[a[one]]]
        none = np.zeros(0, dtype=np.int64)
        return pa.table({"node": np.concatenate([none, *later]), "match": np.concatenate([none, *earlier])})

    laid = exchange.family_blocks(texts.mapInArrow(whole_sets, "node long, members binary"), families)
    turns = families.select("node", F.col("first.doc_id").cast("long").alias("id"), "first.text_key", "first.line_no")
    # Families of one block share groups: lines of different families never match, and most families are tiny.
    whole = (F.col("low") == 0) & (F.col("high") == 0)
    laid = laid.withColumn("component", F.when(whole, F.pmod(F.xxhash64("component"), F.lit(buckets))).otherwise(F.col("component")))
    matches = laid.join(turns, "node").groupBy("component", "low", "high").applyInArrow(compare, "node long, match long")
    nearest = (
        matches.join(families.select(F.col("node").alias("match"), "first"), "match").groupBy("node").agg(F.min("first").alias("earlier"))
    )
    cuts = first.join(nearest, "node", "left").where("copies > 1 or earlier is not null")
    cuts = cuts.select("node", F.least("first", F.coalesce("earlier", "first")).alias("cut"))
    return found.join(cuts, "node").where(F.col("place") > F.col("cut")).select("text_key", "line_no").distinct()


def remove_repeated_lines(docs: DataFrame, percent: int = 80, min_words: int = 1) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, any others) without their repeated lines, plus n_lines_removed.

    doc_id is an integer.  A null text or id leaves a row as it is.  Equal rows are equally old, so they
    don't remove each other's lines.  A text may be left empty.  No rows give no rows, and a column
    already named n_lines_removed is replaced.
    """
    # Rows travel as one column, so that no other column's name can clash.
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("text_key"))
    gone = repeated_lines(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key")), percent, min_words)
    gone = gone.groupBy("text_key").agg(F.collect_list("line_no").alias("gone"))
    kept = F.filter(F.split("doc.text", "\n"), lambda line, at: ~F.array_contains("gone", at.cast("long")))
    text = F.when(F.col("gone").isNotNull() & F.col("doc.text").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("doc.text"))
    return keyed.join(gone, "text_key", "left").select(
        *(text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_lines_removed"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_lines_removed"),
    )
