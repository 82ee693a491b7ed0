"""The stages from raw documents to a training mix, on made-up documents."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_drop_copies_and_leaks_and_keep_the_rest(spark, scratch):
    rng = random.Random(11)
    words = [a + b + c for a in "ka lo mi ru te sha".split() for b in "da fe go pi zu".split() for c in "ne ro la vi sun".split()]
    say = lambda n: [rng.choice(words) for _ in range(n)]
    lines = lambda text, width: "\n".join(" ".join(text[at : at + width]) for at in range(0, len(text), width))
    clean, item = [say(60) for _ in range(30)], say(25)
    texts = [lines(text, 20) for text in clean]
    texts += [
        texts[3],  # an exact copy, of which no line is left
        lines(clean[5], 12),  # the same words in other lines, which only whole documents show
        lines(say(30) + item + say(30), 85),  # holds a benchmark item
        None,
        "",
    ]
    docs = spark.createDataFrame([(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)], COLUMNS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    mixed = corpus_pipeline.run(spark, scratch)
    found = {row.doc_id: row.text for row in mixed.collect() if row.text and row.text.strip()}
    kept = found.keys() & {5, 31}
    assert len(kept) == 1
    assert found.keys() - {5, 31} == set(range(30)) - {5}
    assert all(found[doc] == texts[doc] for doc in found)
