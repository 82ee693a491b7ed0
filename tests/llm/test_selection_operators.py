"""Exact copies, spelling variants and resampling against plain readings of their rules, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablegate.llm import digest_index, spelling_variants, target_sampling
from tablegate.session import new_work_dir

UPPER = {ord(letter): letter.lower() for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
# Extra columns have names that the operators use themselves.
CLASHING = "doc_id long, text string, row long, digest string, score long, kept string, one long, n long"


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", 2, "y", 3, 4) for row in rows], CLASHING)


def made_up_texts():
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "délta", "Éta", "x1", "--", "zeta_theta", "日本"]
    rows = [(n, " ".join(rng.choice(words) for _ in range(rng.randrange(0, 60)))) for n in range(150)]
    rows += [(150 + n, rows[5][1].swapcase() if n % 2 else rows[5][1]) for n in range(90)]
    return rows + [(900, None), (901, ""), (902, " "), (903, "long " * 40_000), (904, "y" * 90_000), (905, "É"), (906, "é")]


def test_one_row_of_each_text_stays(spark):
    rows = made_up_texts()
    groups = {}
    for doc, text in rows:
        groups.setdefault((text or "").translate(UPPER), []).append(doc)
    expected = {
        (doc, max(docs), len(docs), doc == max(docs), hashlib.sha256(text.encode()).hexdigest()) for text, docs in groups.items() for doc in docs
    }
    found = digest_index.keep_newest(table(spark, rows).repartition(5), new_work_dir(spark, "digests")).collect()
    assert len(found) == len(rows) and {tuple(row) for row in found} == expected


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b")]
    found = digest_index.keep_newest(table(spark, rows), new_work_dir(spark, "digests")).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [(0, 2, False), (0, 2, True), (1, 3, False), (1, 3, False), (1, 3, True)]
    assert digest_index.keep_newest(table(spark, []), new_work_dir(spark, "digests")).count() == 0


def test_later_deliveries_only_add_new_texts(spark):
    index = digest_index.open_index(spark, new_work_dir(spark, "digests"))
    first, second = (digest_index.text_digests(table(spark, rows)) for rows in ([(1, "a"), (2, "b")], [(3, "B"), (4, "c")]))
    for delivery in (first, second, second):
        digest_index.append_new(delivery, index)
    assert sorted(r.doc_id for r in spark.table(index).collect()) == [1, 2, 4]
    assert {(r.doc_id, r.keep_id, r.kept) for r in digest_index.copies(second, index).collect()} == {(3, 2, False), (4, 4, True)}


def test_index_is_not_shuffled(spark):
    index = digest_index.open_index(spark, new_work_dir(spark, "digests"))
    digests = digest_index.text_digests(table(spark, made_up_texts()))
    digest_index.append_new(digests, index)
    plan = digests.join(spark.table(index).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:at] + b[at + 1 :] == a for at in range(len(b)))


def made_up_counts():
    """Words with few letters, so that many are one letter apart, and some with runs of equal letters."""
    rng = random.Random(11)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 10))) for _ in range(700)}
    words |= {"a" * n for n in range(4, 12)} | {"ab" * 400, "ab" * 400 + "a", "ÿ" * 6}
    return {word: rng.choice([1, 4, 5, 6, 30, 160]) for word in sorted(words)}


@pytest.mark.parametrize("index_words", [40_000, 20])
def test_variants_match_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling_variants, "INDEX_WORDS", index_words)
    counts = made_up_counts()
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {a: [b for b in words if one_letter_apart(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,)] * 9
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string").repartition(3)).collect()
    assert len(found) == len(words)
    assert {tuple(r) for r in found} == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert sum(form[w] is not None and form[form[w]] is not None for w in words) > 0


def test_words_are_whole_runs_of_letters(spark):
    rows = [(1, "Straße, NAÏVEté x-rayed abcdef1ghijkl Éclairs"), (2, None), (3, "")]
    found = [r.word for r in spelling_variants.word_runs(table(spark, rows), 6).collect()]
    assert found == ["straße", "naÏveté", "abcdef", "ghijkl", "Éclairs"]
    assert spelling_variants.spelling_variants(spelling_variants.word_runs(table(spark, []), 6)).count() == 0


def text_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_features_are_words_and_pairs():
    texts = [text for _, text in made_up_texts()]
    buckets, owner, words = target_sampling.features(pa.array(texts))
    for at, text in enumerate(texts):
        expected = text_features(text)
        assert words[at] == len(expected[0]) and sorted(buckets[owner == at]) == sorted(expected[1])


def test_draw_matches_a_full_sort(spark):
    rows, items = made_up_texts(), [(1, "alpha beta beta"), (2, None), (3, "délta x1")]
    corpus, target = (Counter(b for _, text in part for b in text_features(text)[1]) for part in (rows, items))
    ratio = lambda b: (target[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (target.total() + 10_000))
    expected, able = {}, []
    for doc, text in rows:
        words, found = text_features(text)
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        expected[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
        able += [doc] * (len(words) >= 20)
    drawn = sorted(able, key=lambda doc: (-expected[doc][2], doc))[: 25 * len(able) // 100]
    for doc in expected:
        expected[doc].append(drawn.index(doc) + 1 if doc in drawn else None)
    result = target_sampling.draw_like_targets(table(spark, rows).repartition(4), table(spark, items)).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in result} == expected and len(result) == len(rows)


def test_draw_with_repeated_rows_and_empty_tables(spark):
    text = " ".join(["word"] * 30)
    rows = [(1, text)] * 40 + [(None, text)] * 40
    ranks = [(r.doc_id, r["rank"]) for r in target_sampling.draw_like_targets(table(spark, rows), table(spark, [])).collect()]
    assert sorted(rank for _, rank in ranks if rank) == list(range(1, 21))
    assert target_sampling.draw_like_targets(table(spark, []), table(spark, rows)).count() == 0


def test_nth_key_finds_every_position(spark):
    values = list(np.random.default_rng(1).permutation(300))
    keys = spark.createDataFrame([(int(v) // 7, int(v)) for v in values], "a long, b long")
    for position in (1, 2, 150, 299, 300):
        assert tuple(target_sampling.nth_key(keys, position)) == ((position - 1) // 7, position - 1)
    assert target_sampling.nth_key(keys, 301) is None and target_sampling.nth_key(keys, 0) is None
