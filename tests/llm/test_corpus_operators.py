"""Each corpus operator against a plain reading of the same rule, on small made-up texts."""

import hashlib
import itertools
import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from tablegate.llm import (
    decontamination,
    language,
    language_model,
    line_dedup,
    main_text,
    mixture,
    neighbours,
    repeated_text,
    similar_documents,
    web_archive,
)
from tablegate.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents():
    """Invented texts: random words, copies, near copies, shared passages, odd white space, nulls."""
    rng = random.Random(5)
    words = [a + b for a in "ka lo mi ru te sha én".split() for b in "da fe go pi zu xa ne".split()]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [say(rng.randrange(5, 90)) + "\n" + say(rng.randrange(3, 40)) for _ in range(60)]
    passage = say(20)
    for at in range(0, 60, 7):
        texts[at] += "\n" + passage
    texts += texts[:6] + [t.replace(t.split()[2], "ANDERS", 1) for t in texts[6:14]]
    texts += [None, "", " \t\n", "one", "One", "two words", "x" * 700 + " tail", "a\x0bb\x0cc\r\nd e f g h", "%% && %%"]
    rows = [(n, t, ["en", "fr", None][n % 3], [f"s{n % 4}", None][n % 9 == 0], 0) for n, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[5], "en", "s1", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


def split(text, lower=False):
    found = (text or "").encode()
    return (found.lower() if lower else found).split()


def runs(words, width):
    return {tuple(words[at : at + width]) for at in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_groups_match_all_pairs(docs):
    sets = {}
    for doc, text, *_ in made_up_documents():
        if doc is not None:
            sets[doc] = runs(split(text, True), 3)
    root = {doc: doc for doc in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents.similar_components(docs).collect() if r.doc_id is not None}
    assert found == {(doc, len(sets[doc]), root[doc]) for doc in sets}


@pytest.mark.parametrize("runs_each", [300, 1500, 6000])
def test_unrelated_sets_make_no_family(runs_each):
    made_up = np.random.default_rng(5).integers(0, 1 << 63, (60, runs_each), dtype=np.uint64)
    made_up[1, : runs_each * 9 // 10] = made_up[0, : runs_each * 9 // 10]
    groups = similar_documents.group_number(similar_documents.size_class(runs_each), 80)
    points = np.array([similar_documents.count_vector(members, groups) for members in made_up])
    a, b = similar_documents.connect(points, np.full(60, runs_each), 80)
    assert list(zip(a.tolist(), b.tolist())) == [(0, 1)]


def test_linked_sets_of_different_size_classes_meet(spark):
    # Texts made up for the test: the shorter of each pair is in a lower size class.
    texts = [" ".join(f"{name}{n}" for n in range(length)) for name, length in [("a", 500), ("a", 530), ("b", 1900), ("b", 2100)]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similar_documents.similar_components(table, width=5, percent=80)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(0, 0), (1, 0), (2, 2), (3, 2)}


def test_repeated_passages_go(docs):
    first, rows = {}, [(doc, split(text)) for doc, text, *_ in made_up_documents()]
    for doc, words in rows:
        for at in range(len(words) - 12 if doc is not None else 0):
            run = tuple(words[at : at + 13])
            first[run] = min(first.get(run, doc), doc)
    expected = []
    for doc, words in rows:
        gone = set()
        for at in range(len(words) - 12 if doc is not None else 0):
            if first[tuple(words[at : at + 13])] < doc:
                gone |= set(range(at, at + 13))
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone)
        expected.append((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    found = [(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in repeated_text.remove_repeated_passages(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert any(r[2] for r in expected)


@pytest.mark.parametrize("group,links", [(2048, 1 << 21), (1, 1 << 21), (2048, 0)], ids=["pairs", "large groups", "many links"])
def test_repeated_lines_go(docs, monkeypatch, group, links):
    monkeypatch.setattr(line_dedup, "SMALL_MARKED_GROUP", group)
    monkeypatch.setattr(line_dedup, "LINKS_AT_ONCE", links)
    seen, expected = [], {}
    for doc, text, *_ in sorted((r for r in made_up_documents() if r[0] not in (None, 3) and r[1] is not None), key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            words = set(split(line, True))
            if not words or not any(5 * len(words & other) >= 4 * len(words | other) for other in seen):
                kept.append(line)
            if words:
                seen.append(words)
        expected[doc] = "\n".join(kept)
    rows = line_dedup.remove_repeated_lines(docs.where("doc_id is null or doc_id != 3"))
    found = {r.doc_id: r.text for r in rows.collect()}
    assert {doc: found[doc] for doc in expected} == expected


def test_removed_lines_still_count_as_earlier_ones(spark):
    base = [f"common{n}" for n in range(20)]
    # The second line is like the first, and all others are like the second only.
    lines = [base[2:], base] + [base + [f"own{n}x{m}" for m in range(4)] for n in range(400)]
    table = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(lines)], "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.remove_repeated_lines(table).collect() if r.text] == [0]


def test_scores_are_a_distribution(spark, docs):
    held_out = (docs["doc_id"] % 5 == 1).alias("h")
    rows = language_model.score_texts(docs, held_out).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert math.isfinite(r.score) and r.score < 0 and r.base_score < 0
    empty = [r for r in rows if r.doc_id == 74]
    assert empty[0].n_tokens == 1
    assert sum(r.score for r in rows if not r.held_out) > sum(r.base_score for r in rows if not r.held_out)


def test_scores_match_a_plain_model(spark):
    rng = random.Random(4)
    # Words of uneven frequency, so that bigrams and words are seen once, twice, three and four times.
    say = lambda: " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(0, 40)))
    texts = [say() for _ in range(150)] + ["", None, "Unseen W1"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    tokens = [["<", *split(text, True), ">"] for text in texts]
    learned = [pair for doc, words in enumerate(tokens) if doc % 5 != 1 for pair in itertools.pairwise(words)]
    pairs, uses = Counter(learned), Counter(first for first, _ in learned)
    before, after = Counter(word for _, word in pairs), {}
    for (first, _), count in pairs.items():
        after.setdefault(first, []).append(count)

    def cuts(counts):
        n = [0, *(sum(count == k for count in counts) for k in (1, 2, 3, 4))]
        assert all(n[1:])
        y = n[1] / (n[1] + 2 * n[2])
        return [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]

    by_pair, by_word = cuts(pairs.values()), cuts(before.values())
    spread = sum(by_word[min(count, 3)] for count in before.values()) / (len(before) + 1)

    def chance(first, word):
        lower = (before[word] - by_word[min(before[word], 3)] + spread) / len(pairs)
        if first not in uses:
            return lower
        left = sum(by_pair[min(count, 3)] for count in after[first])
        return (pairs[first, word] - by_pair[min(pairs[first, word], 3)] + left * lower) / uses[first]

    for first in ("<", b"w1", b"unseen"):
        assert sum(chance(first, word) for word in [*before, "unknown"]) == pytest.approx(1)
    found = {r.doc_id: r.score for r in language_model.score_texts(table, table["doc_id"] % 5 == 1).collect()}
    for doc, words in enumerate(tokens):
        assert found[doc] == pytest.approx(sum(math.log10(chance(*pair)) for pair in itertools.pairwise(words)))


def test_mix_meets_targets(docs):
    rows = mixture.mix_sources(docs).collect()
    taken, sizes = {}, {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken.setdefault(r.source, [r.target, 0])[1] += r.taken
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    assert all(abs(target - got) <= 1 for target, got in taken.values())
    # Targets by their rule: weights 1, 2, 3, ... in order of names, at most three times the source.
    names, left, targets = sorted(sizes, key=lambda name: (name is None, name or "")), sum(sizes.values()), {}
    weights = {name: at % 3 + 1 for at, name in enumerate(names)}
    while weights:
        level = left / sum(weights.values())
        full = [name for name, weight in weights.items() if level * weight > 3 * sizes[name]]
        for name in full or list(weights):
            targets[name] = 3 * sizes[name] if full else level * weights[name]
            left -= targets[name]
            del weights[name]
    assert {name: target for name, (target, _) in taken.items()} == pytest.approx(targets)
    assert sum(t for t, _ in taken.values()) == pytest.approx(sum(r.size for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixture.mix_sources(docs).collect()))


def test_items_are_found(spark, docs):
    texts = {doc: text for doc, text, *_ in made_up_documents() if doc is not None}
    items = [(n, " ".join(texts[n].split()[2:30])) for n in range(12)] + [(50, "two words"), (51, None), (52, ""), (53, "not in there at all")]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for item, text in items:
        words = split(text, True)
        wanted = runs(words, 5)
        for doc, other in texts.items():
            held = wanted & {tuple(o) for o in runs(split(other, True), min(5, len(words)) or 1)}
            if wanted and 5 * len(held) >= 4 * len(wanted):
                expected.add((doc, item))
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, table).collect() if r.doc_id is not None} == expected


def test_languages(spark):
    rows = [(n, ["the cat and the dog", "le chat et le chien", "der hund und die katze"][n % 3], ["en", "fr", "de"][n % 3], "h", 0) for n in range(30)]
    rows += [(90, "le chat et le chien et le chat et le chien", "en", "h", 0), (91, None, "en", "h", 0), (92, "", None, None, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.language for r in language.identify_document_languages(table).collect()}
    assert [found[n] for n in (0, 1, 2, 90, 91, 92)] == ["en", "fr", "de", "fr", "und", "und"]
    assert language.keep_identified(table).count() == 31


def test_page_languages_use_markup_and_address(spark):
    said = {"en": "the cat and the dog are in the house", "fr": "le chat et le chien sont dans la maison"}
    page = lambda lang, text: f"<html{f' lang={lang}' if lang else ''}><body><p>{text}</p></body></html>"
    rows = [(n, f"http://h{n}.example.{['uk', 'fr'][n % 2]}/x", page(["en-GB", "fr"][n % 2], said[["en", "fr"][n % 2]])) for n in range(60)]
    # One word of both languages: only the markup, or else the address, can tell.
    rows += [(90, "http://new.example.fr/", page(None, "table")), (91, "http://new.example.uk/", page(None, "table"))]
    rows += [(n, f"http://t{n}.example.org/", page(lang, "table")) for n, lang in [(92, "en"), (93, "fr")]]
    rows += [(95, "http://new.example.fr/", page("fr", "")), (96, "http://new.example.uk/", None)]
    table = spark.createDataFrame([*rows, (94, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.language for r in language.identify_page_languages(table).collect()}
    assert [found[n] for n in (0, 1, 90, 91, 92, 93, 94, 95, 96)] == ["en", "fr", "fr", "en", "en", "fr", "und", "fr", "en"]


def test_languages_of_other_scripts_are_kept(spark):
    texts = ["今天天气很好我们去公园散步", "これはとても古い町の話です", "Сегодня хорошая погода и мы идём гулять", "Η γάτα είναι στο σπίτι", "القط في البيت مع الكلب"]
    rows = [(n, text, [None, code][n % 2], "h", 0) for n, (text, code) in enumerate(zip(texts, ["zh", "ja", "ru", "el", "ar"], strict=True))]
    rows += [(n, "the cat and the dog are in the house", "en", "h", 0) for n in range(10, 40)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.language for r in language.identify_document_languages(table).collect()}
    assert [found[n] for n in range(5)] == ["zh", "ja", "ru", "el", "ar"]
    assert language.keep_identified(table).count() == 35


def test_gibberish_has_no_language_in_a_large_corpus(spark):
    rng = random.Random(8)
    syllables = "the an in er on re at en nd ti es or te of ed is it al ar st to nt ng se ha".split()
    say = lambda: " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 6))) for _ in range(2000))
    # Made up for the test: words enough to fill any table of hashed words, and random letters.
    noise = " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxzaeiouy", k=7)) for _ in range(40))
    rows = [(n, say(), "en", "h", 0) for n in range(60)] + [(90, noise, "en", "h", 0), (91, "%% && 12 — 😀 %%", "en", "h", 0), (92, "the end", None, "h", 0)]
    kept = {r.doc_id for r in language.keep_identified(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {*range(60), 92}


def test_main_text():
    body = "The cat was on the mat and it is of the best that there is in all of the town. " * 4
    page = f"""<nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div><h1>Cats &amp; dogs</h1>
        <p>{body}<p>Short <b>e</b>nd.</p><div id=comments><p>{body}</p></div><script>"</p>"</script><footer>c</footer>"""
    assert main_text.main_text(page) == " ".join(f"Cats & dogs {body} Short end.".split())
    assert main_text.main_text(None) == main_text.main_text("") == ""
    assert main_text.main_text("<article><aside>no</aside><p>yes &lt;b&gt;</article>") == "yes <b>"
    story = " ".join(body.split())
    teaser = "<article><h2>More</h2><p>Read on</p></article>"
    assert story in main_text.main_text(f"<div><p>{body}</p><p>{body}</p></div>{teaser}")
    wrapped = f"<div class='content-sidebar-wrap'><article><p>{body}</p></article><div class=sidebar><p>{body}</p></div></div>"
    assert main_text.main_text(wrapped) == story


def test_main_text_in_any_language():
    for body in ("Сегодня хорошая погода, и мы долго гуляем по старому парку у реки. " * 4, "今天天气很好我们去公园散步然后回家吃饭。" * 8):
        assert main_text.main_text(f"<nav><a href=x>x</a></nav><div><p>{body}</p></div><div class=ads>{body}</div>") == body.strip()


def test_main_text_keeps_links_of_the_article_and_drops_what_is_beside_it():
    body = "The cat was on the mat and it is of the best that there is in all of the town. " * 4
    story = " ".join(body.split())
    linked = f"<article><h2><a href=a>A linked heading</a></h2><p>{body}</p><ul><li><a href=b>First</a><li><a href=c>Second</a></ul><p>{body}</p></article>"
    assert main_text.main_text(linked) == f"A linked heading {story} First Second {story}"
    assert main_text.main_text(f"<p>{body}<span class=share><span>Tweet</span> Share it</span></p><p>{body}</p>") == f"{story} {story}"
    for name in ("discussion", "responses"):
        assert main_text.main_text(f"<p>{body}</p><section id={name}><p>{body}</p></section>") == story
    assert main_text.main_text("<p>Copyright 2020</p><p>Imprint</p>") == ""
    assert main_text.main_text("<main><ul><li><a href=a>News</a><li><a href=b>Sport</a></ul></main>") == ""


def test_main_text_of_broken_pages_takes_linear_time():
    start = time.monotonic()
    for part in ("<a", "<a ", '<a ">"', "</script ", "<div>", "<div class=ad>x", "<!--", "<", "<title", "<p '"):
        main_text.main_text(part * 30000)
        main_text.main_text(part * 30000 + ">")
    main_text.main_text("<div>" * 30000 + "</b></table>" * 30000)
    assert time.monotonic() - start < 60


def test_archives_round_trip(spark):
    rows = [(4, "http://b.example.com/x", "é" * 80), (2, "http://a.example.com/", "é" * 80), (9, None, None), (7, "http://a.example.com/", "s"), (8, "u", "s")]
    path = new_work_dir(spark, "test")
    found = web_archive.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path).collect()
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        (4, 160, "revisit", 2), (2, 160, "response", None), (9, 0, "response", None), (7, 1, "response", None), (8, 1, "response", None)
    }
    assert {r.payload_digest for r in found if r.page_id in (2, 4)} == {hashlib.sha256(("é" * 80).encode()).hexdigest()}
    assert sorted(payload.decode() for _, _, payload in web_archive.look_up(spark, f"{path}/index", "http://A.example.com")) == ["s", "é" * 80]


def test_neighbour_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[100:200] = vectors[7]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(1600, None), (1620, [0.0] * 12), (1640, [float("nan")] * 12), (1660, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for query in range(0, 1500, 20):
        products = vectors.astype(float) @ vectors[query].astype(float)
        products[query] = -np.inf
        best = np.lexsort((np.arange(1500), -products))[:20]
        assert sorted(found[query]) == list(range(1, 21))
        hits += len(set(best.tolist()) & {v for v, _ in found[query].values()})
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 20 * 75


def test_mixed_texts_are_cut_at_the_budget(docs):
    rows = docs.where("doc_id is not null and doc_id != 3").withColumn("key", docs["doc_id"]).withColumn("copies", docs["doc_id"])
    words = lambda text: len(split(text))
    wanted = {}
    for r in mixture.mix_sources(rows).collect():
        wanted[r.source] = wanted.get(r.source, 0) + r.taken
    found, texts = {}, {doc: text for doc, text, *_ in made_up_documents()}
    for r in mixture.mix_documents(rows).collect():
        found[r.source] = found.get(r.source, 0) + r.copies * words(r.text)
        assert texts[r.doc_id].startswith(r.text) and r.key == r.doc_id
    assert found == {source: taken for source, taken in wanted.items() if taken}


def test_long_lines_with_common_rare_words_stay_apart():
    rng = np.random.default_rng(7)
    # Sets of 300 words of which 60 are the same; too different to match, and marks must tell.
    shared = rng.integers(0, 1 << 36, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([shared, rng.integers(0, 1 << 36, 240, dtype=np.uint64)])) for _ in range(200)]
    sizes = np.array([len(s) for s in sets])
    marks = line_dedup._marks(np.concatenate(sets), np.cumsum(sizes) - sizes)
    held = line_dedup._Held(80, sizes, np.zeros(200, dtype=int), marks)
    ones, others = np.triu_indices(200, 1)
    assert not len(held.may_match(ones, others))


def test_columns_of_any_name_and_no_rows(spark, docs):
    names = ["text_key", "gone", "doc", "found_id", "node", "key"]
    more = docs.select("*", *(docs["lang"].alias(name) for name in names))
    items = spark.createDataFrame([(1, "not in there at all")], "item_id long, text string")
    for rows, count in ((more, docs.count()), (more.limit(0), 0)):
        cleaned = line_dedup.remove_repeated_lines(rows)
        assert cleaned.columns == [*rows.columns, "n_lines_removed"] and cleaned.count() == count
        assert decontamination.remove_contaminated(rows, items).count() == count
