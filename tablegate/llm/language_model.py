"""An interpolated modified Kneser-Ney bigram model, counted and applied on Spark.

Tokens are lower-cased words and one end token per text.  Texts lie in parts of
bounded size.  The model never lies in one place: it is spread over hash
buckets, and each part fetches just the entries that its own texts need, as
sorted hash arrays that the worker maps from a temporary file while scoring.

* Each part asks once per distinct bigram, whatever its frequency, so the
  commonest word costs one entry per part.  Buckets add up the counts; one part
  is told to own each bigram.
* From the bigrams it owns, a part knows how many followers and predecessors
  they add to a word.  Word buckets sum these and reply with whole statistics.
* Discounts follow from counts of counts, which a scalar subquery sums up.

Bigrams are known by 40-bit hashes within their bucket: about one in a million
shares its count with another.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm import exchange
from tablegate.llm.words import mix, word_hashes

PART_BYTES = 24 << 20
KEY_BITS = np.uint64(40)
START, END = mix(np.array([101, 102], dtype=np.uint64))
#: What word buckets sum: occurrences, predecessors, and followers seen once, twice, oftener.
WORD_COLUMNS = 5
#: Totals: words, tokens; words by number of predecessors 1, 2, 3, 4, any; bigrams by count 1, 2, 3, 4.
TOTALS = 11


def mapped(values: np.ndarray) -> np.ndarray:
    """The same array in an unnamed temporary file, so that memory holds only the pages in use."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them in 32 bits."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    places = np.empty(len(values), dtype=np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return ordered[new], places


class _Part:
    """Token stream of a part's texts, its distinct bigrams and distinct words."""

    def __init__(self, rows: pa.Table, buckets: int):
        # The same order in every pass, so that replies fit the questions.
        rows = rows.select(["doc_id", "text", "held_out"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids, self.held_out, self.buckets = rows["doc_id"], rows["held_out"].to_numpy(), buckets
        hashes, bounds = word_hashes(rows["text"], lower=True)
        del rows
        texts = np.arange(len(bounds) - 1)
        self.lengths = np.diff(bounds) + 1
        self.starts = bounds[:-1] + texts
        tokens = np.insert(hashes, bounds[1:], END)
        del hashes
        self.learned = np.repeat(~self.held_out, self.lengths)
        pairs = np.empty_like(tokens)
        pairs[1:] = tokens[:-1]
        pairs[self.starts] = START
        pairs *= np.uint64(0x9E3779B97F4A7C15)
        pairs += tokens
        # Ordered by bucket, as the replies will be.
        words, word = _numbered(np.append(tokens, START))
        del tokens
        order = np.argsort(words % np.uint64(buckets), kind="stable")
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        self.words, self.word = words[order], place[word]
        del word
        self.start_word = self.word[-1]
        self.word = self.word[:-1]
        pairs = mix(pairs)
        bucket = (pairs >> KEY_BITS) % np.uint64(buckets)
        bucket <<= KEY_BITS
        pairs &= np.uint64((1 << 40) - 1)
        pairs |= bucket
        del bucket
        self.pairs, self.pair = _numbered(pairs)

    def contexts(self) -> np.ndarray:
        """The word before each token."""
        found = np.empty_like(self.word)
        found[1:] = self.word[:-1]
        found[self.starts] = self.start_word
        return found

    def pair_buckets(self) -> np.ndarray:
        return (self.pairs >> KEY_BITS).astype(np.int64)

    def word_buckets(self) -> np.ndarray:
        return (self.words % np.uint64(self.buckets)).astype(np.int64)


def _by_significance(entries: bytes | memoryview | pa.Buffer) -> bytes:
    """64-bit entries as all lowest bytes, then all second ones and so on: small numbers then compress to little."""
    return np.frombuffer(entries, dtype=np.uint8).reshape(-1, 8).T.tobytes()


def _entries(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """The 64-bit entries of each row, as before ``_by_significance``."""
    return [np.ascontiguousarray(np.frombuffer(value.as_buffer(), dtype=np.uint8).reshape(8, -1).T).view(dtype).ravel() for value in column]


def _all_entries(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=dtype), *_entries(column, dtype)])


def _to_send(batch: pa.RecordBatch) -> pa.Table:
    columns = {name: batch.column(name) for name in ("bucket", "part")}
    for name in ("keys", "counts"):
        columns[name] = pa.array([_by_significance(value.as_buffer()) for value in batch.column(name)], pa.binary())
    return pa.table(columns, schema=_ASKED)


def _in_order(replies: pa.Table, kind: int, dtype: type) -> np.ndarray:
    """Replies of one kind, joined in the order of their buckets."""
    rows = replies.filter(pa.compute.equal(replies["kind"], kind)).sort_by("bucket")
    return _all_entries(rows["counts"], dtype)


_ASKED = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_REPLIED = pa.schema([("part", pa.int64()), ("kind", pa.int64()), ("bucket", pa.int64()), ("counts", pa.binary())])


def _ask_pairs(buckets: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    def ask(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        part = _Part(rows, buckets)
        counts = np.bincount(part.pair[part.learned], minlength=len(part.pairs))
        # Sorted keys travel as steps from one to the next.
        bucket = part.pair_buckets()
        steps = np.diff(part.pairs, prepend=np.uint64(0))
        starts, _ = exchange.runs(bucket)
        steps[starts] = part.pairs[starts] & np.uint64((1 << 40) - 1)
        return _to_send(exchange.pack(bucket, {"keys": steps, "counts": counts}, part=key[0].as_py()))

    return ask


def _answer_pairs(asked: pa.Table) -> pa.Table:
    """Each bigram's count in all learned texts, doubled, plus one for the part that owns it."""
    keys = [np.cumsum(steps) for steps in _entries(asked["keys"], np.uint64)]
    sizes = [len(found) for found in keys]
    counts = _all_entries(asked["counts"], np.int64)
    _, pair = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(pair, weights=counts).astype(np.int64)
    part = np.repeat(asked["part"].to_numpy(), sizes)
    held = np.flatnonzero(counts)
    first = np.full(len(totals), np.iinfo(np.int64).max)
    np.minimum.at(first, pair[held], part[held])
    replies = totals[pair] * 2 + ((first[pair] == part) & (counts > 0))
    replies = np.split(replies.astype(np.uint64), np.cumsum(sizes)[:-1])
    return pa.table(
        [asked["part"], pa.array(np.zeros(len(sizes), dtype=np.int64)), asked["bucket"], pa.array([_by_significance(r) for r in replies])],
        schema=_REPLIED,
    )


def _ask_words(buckets: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table, pa.Table], pa.Table]:
    def ask(key: tuple[pa.Scalar, ...], rows: pa.Table, replies: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return _ASKED.empty_table()
        part = _Part(rows, buckets)
        found = _in_order(replies, 0, np.uint64)
        # One occurrence stands for each bigram that this part owns.
        sample = np.empty(len(part.pairs), dtype=np.int64)
        sample[part.pair] = np.arange(len(part.pair))
        own = np.flatnonzero(found & np.uint64(1))
        seen, sample = (found[own] >> np.uint64(1)).astype(np.int64), sample[own]
        many, context = len(part.words), part.contexts()
        columns = [np.bincount(part.word[part.learned], minlength=many), np.bincount(part.word[sample], minlength=many)]
        columns += [np.bincount(context[sample[np.minimum(seen, 3) == n]], minlength=many) for n in (1, 2, 3)]
        columns[0][part.start_word] = int((~part.held_out).sum())
        counts = np.column_stack(columns).astype(np.int64)
        batch = _to_send(exchange.pack(part.word_buckets(), {"keys": part.words, "counts": counts}, part=key[0].as_py()))
        # Bigrams by count, under a bucket of their own sign so that they are summed, not looked up.
        tally = np.bincount(np.minimum(seen, 5), minlength=6)[1:5].astype(np.int64)
        extra = pa.table([[-1], [key[0].as_py()], [b""], [_by_significance(tally)]], schema=_ASKED)
        return pa.concat_tables([batch, extra])

    return ask


def _word_sums(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, word = np.unique(_all_entries(asked["keys"], np.uint64), return_inverse=True)
    counts = _all_entries(asked["counts"], np.int64).reshape(-1, WORD_COLUMNS)
    totals = np.column_stack([np.bincount(word, weights=counts[:, c], minlength=len(words)) for c in range(WORD_COLUMNS)])
    return words, word, totals.astype(np.int64)


def _answer_words(asked: pa.Table) -> pa.Table:
    if asked["bucket"][0].as_py() < 0:
        return _REPLIED.empty_table()
    _, word, totals = _word_sums(asked)
    sizes = [len(keys.as_buffer()) // 8 for keys in asked["keys"]]
    replies = np.split(totals[word], np.cumsum(sizes)[:-1])
    return pa.table(
        [asked["part"], pa.array(np.ones(len(sizes), dtype=np.int64)), asked["bucket"], pa.array([_by_significance(np.ascontiguousarray(r)) for r in replies])],
        schema=_REPLIED,
    )


def _count_totals(asked: pa.Table) -> pa.Table:
    """One bucket's share of the totals."""
    found = np.zeros(TOTALS, dtype=np.int64)
    if asked["bucket"][0].as_py() < 0:
        found[7:] = _all_entries(asked["counts"], np.int64).reshape(-1, 4).sum(axis=0)
    else:
        words, _, totals = _word_sums(asked)
        totals = totals[words != START]
        before = totals[:, 1]
        found[:7] = [(totals[:, 0] > 0).sum(), totals[:, 0].sum(), *((before == n).sum() for n in (1, 2, 3, 4)), before.sum()]
    return pa.table({f"t{n}": [int(value)] for n, value in enumerate(found)})


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and more; fixed ones where counts of counts are too thin."""
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
        if (found[1:] > 0).all() and (found[1:] < [1, 2, 3]).all():
            return found
    return np.array([0, 0.5, 1.0, 1.5])


def _score(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(rows: pa.Table, replies: pa.Table) -> pa.Table:
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        if not rows.num_rows:
            types = [rows["doc_id"].type, pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            return pa.table([pa.array([], t) for t in types], names)
        part = _Part(rows, buckets)
        totals = np.array(replies["totals"].filter(pa.compute.is_valid(replies["totals"]))[0].as_py(), dtype=np.float64)
        vocabulary, learned, alone, two, three, four, pairs = totals[:7]
        pair_counts = mapped((_in_order(replies, 0, np.uint64) >> np.uint64(1)).astype(np.float64))
        words = mapped(_in_order(replies, 1, np.int64).reshape(-1, WORD_COLUMNS).astype(np.float64))
        by_pair, by_word = discounts(*totals[7:]), discounts(alone, two, three, four)

        # Words by their number of distinct predecessors; what is discounted is spread over all words and one unknown.
        before = words[:, 1]
        # Every learned word has a predecessor, so the rest have three or more.
        spread = by_word[1] * alone + by_word[2] * two + by_word[3] * (vocabulary - alone - two)
        lower = (before - by_word[np.minimum(before, 3).astype(int)] + spread / (vocabulary + 1)) / max(pairs, 1)
        if not pairs:
            lower = np.full(len(words), 1 / (vocabulary + 1))
        # Everything is worked out per distinct bigram or word; tokens only gather it.
        kept = pair_counts - by_pair[np.minimum(pair_counts, 3).astype(np.int8)]
        seen = np.maximum(words[:, 0], 1)
        left = np.where(words[:, 0] > 0, words[:, 2:] @ by_pair[1:] / seen, 1.0)
        context = part.contexts()
        scores = left[context]
        scores *= lower[part.word]
        scores += kept[part.pair] / seen[context]
        del context
        np.log10(scores, out=scores)
        known = (words[:, 0] > 0).astype(np.int64)[part.word]
        base = np.log10((words[:, 0] + 0.5) / (learned + 0.5 * (vocabulary + 1)))[part.word]
        sums = [np.add.reduceat(values, part.starts) for values in (known, base, scores)]
        return pa.table(
            [part.ids, part.held_out, part.lengths, sums[0], np.full(len(part.ids), int(learned)), sums[1], sums[2]], names
        )

    return score


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in learning),
    train_tokens, base_score (smoothed unigrams) and score, both log10
    probabilities of the text.  A null or empty text is one end token; a null
    ``held_out`` counts as false; repeated rows are scored, and learned, each.
    """
    spark = docs.sparkSession
    groups = exchange.group_count(spark, exchange.text_size(docs, text_column), PART_BYTES)
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    ).withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
    asked, replied = "bucket long, part long, keys binary, counts binary", "part long, kind long, bucket long, counts binary"
    pairs = texts.groupBy("part").applyInArrow(_ask_pairs(groups), asked).groupBy("bucket").applyInArrow(_answer_pairs, replied)
    words = texts.groupBy("part").cogroup(pairs.groupBy("part")).applyInArrow(_ask_words(groups), asked)
    names = [f"t{n}" for n in range(TOTALS)]
    totals = words.groupBy("bucket").applyInArrow(_count_totals, ", ".join(f"{n} long" for n in names))
    totals = totals.agg(F.array(*(F.sum(n) for n in names)).alias("totals"))
    answers = words.groupBy("bucket").applyInArrow(_answer_words, replied)
    replies = pairs.withColumn("totals", F.lit(None).cast("array<long>")).unionByName(answers.withColumn("totals", totals.scalar()))
    id_type = docs.schema[id_column].dataType.simpleString()
    return texts.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(
        _score(groups),
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
