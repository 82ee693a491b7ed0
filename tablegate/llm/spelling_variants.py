"""Grouping of spelling variants: words of a corpus that differ by one letter.

Two words that differ by one inserted, deleted or replaced letter have their first or
their last half in common.  So each word goes to two groups, by its first and by its
last letters.  A group indexes its words, joined by delimiters, by the ranks of their
sorted suffixes (an FM-index; read backwards for shared beginnings), and searches all
words at once: the shared half exactly, from its outer end inwards, then on across the
other half with one error.  A pair that both searches can find is counted by the first.

Groups hold a bounded number of words.  A group with more is cut into blocks, each with
an index of its own, and its words are searched in every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.exchange import checkpoint_root

#: Words in one index.
INDEX_WORDS = 40_000
LETTERS = "a-zÀ-ÿ"
_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def word_runs(docs: DataFrame, min_letters: int) -> DataFrame:
    """(doc_id, word) of every run of at least so many letters, A-Z lower-cased; a null text has none."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


class SuffixRanks:
    """Words as one delimited text, with the ranks of its suffixes.

    The suffixes that begin with a given string have neighbouring ranks.  Such an interval
    is stepped to the string with one letter more in front.
    """

    def __init__(self, words: list[str]):
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), dtype=np.uint32)
        self.alphabet, text = np.unique(codes, return_inverse=True)
        size, ends = len(text), np.flatnonzero(text == 0)
        starts = np.concatenate(([0], ends[:-1] + 1))
        end = np.repeat(ends, ends - starts + 1)
        ranks, width, places = text.astype(np.int64), 1, np.arange(size)
        while width <= int((ends - starts).max(initial=0)):
            after = places + width
            following = np.where(after <= end, ranks[np.minimum(after, size - 1)], 0)
            _, ranks = np.unique(ranks * (size + 1) + following, return_inverse=True)
            width *= 2
        order = np.argsort(ranks, kind="stable")
        self.size, self.count = size, len(words)
        before = text[order - 1]
        whole = np.isin(order, starts)
        before[whole] = 0
        self.before = before
        self.keys = np.sort(before * size + np.arange(size))
        # Whole words in sorted order, as the last step ranks them.
        self.word_at = np.searchsorted(starts, order[whole])

    def step(self, letters: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Bounds of intervals with a letter (0: the delimiter) put in front."""
        return np.searchsorted(self.keys, letters * self.size + ranks)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letters as numbers, with each word's start and length; unknown letters match nothing."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        found = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        lengths = np.array([len(word) for word in words], dtype=np.int64)
        return np.where(self.alphabet[found] == codes, found, len(self.alphabet)), np.cumsum(lengths) - lengths, lengths

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for the letters that may stand in front, the delimiter left out."""
        many = high - low > len(self.alphabet)
        few = np.flatnonzero(~many)
        sizes = (high - low)[few]
        interval = np.repeat(few, sizes)
        place = np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[interval]
        pairs = np.unique(interval * len(self.alphabet) + self.before[place])
        every = np.flatnonzero(many)[:, None] * len(self.alphabet) + np.arange(len(self.alphabet))
        pairs = np.concatenate([pairs, every.ravel()])
        pairs = pairs[pairs % len(self.alphabet) > 0]
        return pairs // len(self.alphabet), pairs % len(self.alphabet)


def near_words(index: SuffixRanks, words: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, indexed word) with one error before the last ``exact`` letters of the word."""
    letters, starts, lengths = index.encode(words)
    exact = np.asarray(exact)
    low, high = np.zeros(len(words), dtype=np.int64), np.full(len(words), index.count)
    alive = np.arange(len(words))
    branches: list[tuple[np.ndarray, ...]] = []
    for matched in range(int(lengths.max(initial=0)) + 1):
        # All that is alive has its last ``matched`` letters in the index.
        ready = alive[exact[alive] <= matched]
        left = lengths[ready] - matched
        inner = left > 0
        following = np.where(inner, letters[np.minimum(starts[ready] + np.maximum(left - 1, 0), len(letters) - 1)], -1)
        branches.append((ready[inner], low[ready[inner]], high[ready[inner]], left[inner] - 1))
        at, letter = index.letters_before(low[ready], high[ready])
        # A letter equal to the next one may as well be inserted behind it, and replaces nothing.
        at, letter = at[letter != following[at]], letter[letter != following[at]]
        lower, upper = index.step(letter, low[ready[at]]), index.step(letter, high[ready[at]])
        branches.append((ready[at], lower, upper, left[at]))
        at, lower, upper = at[inner[at]], lower[inner[at]], upper[inner[at]]
        branches.append((ready[at], lower, upper, left[at] - 1))
        alive = alive[lengths[alive] > matched]
        letter = letters[starts[alive] + lengths[alive] - matched - 1]
        low[alive], high[alive] = index.step(letter, low[alive]), index.step(letter, high[alive])
        alive = alive[low[alive] < high[alive]]
        if not len(alive):
            break
    word, low, high, left = (np.concatenate(parts) for parts in zip(*branches, strict=True))
    found = []
    while len(word):
        kept = low < high
        word, low, high, left = word[kept], low[kept], high[kept], left[kept]
        done = left == 0
        first, last = index.step(np.zeros(done.sum(), dtype=np.int64), low[done]), index.step(np.zeros(done.sum(), dtype=np.int64), high[done])
        found.append(word[done][first < last] * index.count + first[first < last])
        word, low, high, left = word[~done], low[~done], high[~done], left[~done] - 1
        letter = letters[starts[word] + left]
        low, high = index.step(letter, low), index.step(letter, high)
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
    return pairs // index.count, index.word_at[pairs % index.count]


def _search_group(group: pa.Table) -> pa.Table:
    """Each word's number of near words in this block, and the most frequent one."""
    words, held = group["word"].to_pylist(), np.flatnonzero(group["held"].to_numpy())
    indexed, sizes = [words[at] for at in held], group["n"].to_numpy()[held]
    if not indexed:
        return _FOUND.empty_table()
    first = group["edge"][0].as_py() == "first"
    turned = (lambda word: word[::-1]) if first else (lambda word: word)
    exact = [len(word) // 2 if first else len(word) - len(word) // 2 for word in words]
    asked, near = near_words(SuffixRanks([turned(word) for word in indexed]), [turned(word) for word in words], exact)
    if first:
        once = [not indexed[b].endswith(words[a][len(words[a]) // 2 :]) for a, b in zip(asked.tolist(), near.tolist(), strict=True)]
        asked, near = asked[np.array(once, dtype=bool)], near[np.array(once, dtype=bool)]
    place = np.empty(len(indexed), dtype=np.int64)
    place[sorted(range(len(indexed)), key=indexed.__getitem__)] = np.arange(len(indexed))
    order = np.lexsort((place[near], -sizes[near], asked))
    asked, near = asked[order], near[order]
    which, best, counts = np.unique(asked, return_index=True, return_counts=True)
    return pa.table(
        [[words[at] for at in which], counts, [indexed[at] for at in near[best]], sizes[near[best]]], schema=_FOUND
    )


def near_word_counts(words: DataFrame, edge: int) -> DataFrame:
    """Per word of (word, n) that has near words: n_near, and the most frequent one as ``near`` (n, form).

    ``edge`` is half the length of the shortest word, rounded down.
    """
    spark = words.sparkSession
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * words.count() // INDEX_WORDS)
    ends = F.array(
        F.struct(F.lit("first").alias("edge"), F.substring("word", 1, edge).alias("letters")),
        F.struct(F.lit("last").alias("edge"), F.expr(f"right(word, {edge})").alias("letters")),
    )
    laid = words.select("word", "n", F.explode(ends).alias("end")).select(
        "word", "n", "end.edge", F.pmod(F.xxhash64("end.letters"), F.lit(groups)).alias("group")
    )
    sizes = laid.groupBy("edge", "group").agg(F.ceil(F.count("*") / INDEX_WORDS).alias("blocks"))
    # One row for each group, and there is a group for every ten thousand words at most.
    blocks = laid.join(sizes, ["edge", "group"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    held = F.pmod(F.xxhash64("word"), "blocks") == F.col("block")
    found = (
        blocks.withColumn("held", held)
        # A fixed number of tasks: searching takes far longer than the size of the words suggests.
        .repartition(groups, "edge", "group", "block")
        .groupBy("edge", "group", "block")
        .applyInArrow(_search_group, "word string, n_near long, form string, form_n long")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for the links (word, form): the last form that following them from the word leads to.

    Links never lead back.  Each round doubles the steps taken.
    """
    checkpoint_root(forms.sparkSession)
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("via"), F.col("root").alias("end"))
        steps = steps.join(onward, steps["root"] == onward["via"], "left").select(
            "word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")
        ).checkpoint()
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(occurrences: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Per word that occurs often enough: word, form, root, n, n_near, form_n.

    ``occurrences`` has a row for each time that ``word`` occurs; nulls and shorter words are left
    out.  ``form`` is the most frequent word one letter away (ties: the first in code point order)
    if it is at least ``ratio`` (2 or more) times as frequent, else null, as is ``form_n``.
    ``root`` is where the forms lead to.  No occurrences give no rows; other columns play no part.
    """
    checkpoint_root(occurrences.sparkSession)
    words = (
        occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).checkpoint()
    )
    form = F.when(-F.col("near.order") >= ratio * F.col("n"), F.struct("near.form", (-F.col("near.order")).alias("n")))
    found = words.join(near_word_counts(words, min_letters // 2), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form")
    ).checkpoint()
    roots = last_forms(found.where("form is not null").select("word", "form.form"))
    return found.join(roots, "word", "left").select(
        "word", "form.form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n")
    )
