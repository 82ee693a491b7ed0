"""Language identification by fusing text, declared language, address suffix and host.

Three kinds of evidence are multiplied as odds:

* Text: frequencies of three bytes in a row, in ``CELLS`` hashed cells, learned from
  all texts that declare a language, or else are in a script that stands for one.
  A text that no language explains better than chance is in none, however large
  the corpus.  Digits and signs say nothing.
* Declaration: the declared language is right with probability ``TRUST``.
* Host: language shares of each host, smoothed towards those of its address
  suffix, and these towards the whole corpus.  They are grouped counts of what the
  texts alone say, so a wrong declaration doesn't confirm itself.

Languages are two-letter codes, which bounds every table that reaches a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm import exchange
from tablegate.llm.main_text import main_text
from tablegate.llm.words import slices, text_buffers

CELLS = 1 << 15
TRUST = 0.9
#: Pseudo-documents with which a prior pulls on its host or suffix.
SMOOTHING = 10.0
#: Neighbouring bytes aren't independent; each counts as this part of one.
BYTE_WEIGHT = 0.15
UNDETERMINED = "und"
_MARKED = re.compile(r"""<html\b[^>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([\w-]+)""", re.I)
#: Code points of scripts, with the language that an undeclared text in them is taken for.
SCRIPTS = [
    ("el", 0x370, 0x3FF), ("ru", 0x400, 0x52F), ("hy", 0x530, 0x58F), ("he", 0x590, 0x5FF), ("ar", 0x600, 0x77F), ("hi", 0x900, 0x97F),
    ("bn", 0x980, 0x9FF), ("pa", 0xA00, 0xA7F), ("gu", 0xA80, 0xAFF), ("or", 0xB00, 0xB7F), ("ta", 0xB80, 0xBFF), ("te", 0xC00, 0xC7F),
    ("kn", 0xC80, 0xCFF), ("ml", 0xD00, 0xD7F), ("si", 0xD80, 0xDFF), ("th", 0xE00, 0xE7F), ("lo", 0xE80, 0xEFF), ("bo", 0xF00, 0xFFF),
    ("my", 0x1000, 0x109F), ("ka", 0x10A0, 0x10FF), ("ko", 0x1100, 0x11FF), ("am", 0x1200, 0x139F), ("km", 0x1780, 0x17FF),
    ("ja", 0x3040, 0x30FF), ("zh", 0x3400, 0x9FFF), ("ko", 0xAC00, 0xD7A3),
]
_SCRIPT_LANGUAGES = sorted({name for name, _, _ in SCRIPTS})
_SPACE = np.uint8(32)
_LETTER = np.array([chr(b).lower().encode()[0] if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256)], dtype=np.uint8)


def _script_table() -> np.ndarray:
    """Place in ``_SCRIPT_LANGUAGES``, plus one, by the first two bytes of a character."""
    table = np.zeros(1 << 16, dtype=np.uint8)
    for name, first, last in SCRIPTS:
        for point in range(first, last + 1):
            lead = chr(point).encode()
            table[lead[0] << 8 | lead[1]] = _SCRIPT_LANGUAGES.index(name) + 1
    return table


_SCRIPT = _script_table()


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in lower case, with spaces for what isn't a letter, and the texts' n + 1 offsets."""
    found, offsets = text_buffers(texts)
    data = np.append(_LETTER[found], np.full(4, _SPACE))
    # Latin-1 signs, punctuation and symbols, wide punctuation, emoji.
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    for signs, width in ((data == 0xC2, 2), (data == 0xE2, 3), (pairs == 0xE380, 3), (pairs == 0xEFBC, 3), (pairs == 0xF09F, 4)):
        at = np.flatnonzero(signs)
        for step in range(width):
            data[at + step] = _SPACE
    return data[: len(found)], offsets


def _cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every letter byte with its two neighbours, and the n + 1 bounds of each text's cells."""
    before, after = np.append(_SPACE, data[:-1]), np.append(data[1:], _SPACE)
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = _SPACE, _SPACE
    at = np.flatnonzero(data != _SPACE)
    three = before[at].astype(np.uint32) << np.uint32(16) | data[at].astype(np.uint32) << np.uint32(8) | after[at]
    return (three * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int64), np.searchsorted(at, offsets)


def _script_languages(data: np.ndarray, offsets: np.ndarray) -> list[str | None]:
    """The language that the script of most letters stands for, per text."""
    at = np.flatnonzero((data != _SPACE) & ((data < 0x80) | (data >= 0xC0)))
    following = np.append(data, _SPACE)[at + 1]
    script = _SCRIPT[data[at].astype(np.int64) << 8 | following]
    row = np.searchsorted(offsets, at, side="right") - 1
    width = len(_SCRIPT_LANGUAGES) + 1
    counts = np.bincount(row * width + script, minlength=(len(offsets) - 1) * width).reshape(-1, width)
    # Japanese mixes its own letters with Chinese ones.
    ja, zh = (_SCRIPT_LANGUAGES.index(name) + 1 for name in ("ja", "zh"))
    mixed = counts[:, ja] * 5 > counts[:, zh]
    counts[mixed, ja] += counts[mixed, zh]
    counts[mixed, zh] = 0
    most = counts.argmax(axis=1)
    clear = 2 * counts.max(axis=1) > counts.sum(axis=1)
    return [_SCRIPT_LANGUAGES[x - 1] if x and ok else None for x, ok in zip(most, clear, strict=True)]


def learn_letters(texts: DataFrame) -> dict[str, np.ndarray]:
    """Cell counts per declared language, or else that of the script, over all rows with text and declared."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                data, offsets = _letters(part.column("text"))
                cells, bounds = _cells(data, offsets)
                scripts = _script_languages(data, offsets)
                said = [a or b or "" for a, b in zip(part.column("declared").to_pylist(), scripts, strict=True)]
                names, code = np.unique(np.array(said, dtype="U2"), return_inverse=True)
                code = np.repeat(code, np.diff(bounds))
                found = np.bincount(code * CELLS + cells, minlength=len(names) * CELLS).reshape(-1, CELLS)
                for name, counts in zip(names.tolist(), found, strict=True):
                    if name and counts.any():
                        total[name] = total.get(name, 0) + counts
        yield exchange.count_rows({f"{name}{at}": part for name, counts in total.items() for at, part in enumerate(np.split(counts, 16))})

    rows = exchange.add_counts(texts.mapInArrow(count, exchange.COUNT_ROWS)).collect()
    tables: dict[str, np.ndarray] = {}
    for row, counts in rows:
        table = tables.setdefault(row[:2], np.zeros((16, CELLS // 16), dtype=np.int64))
        table[int(row[2:])] = np.frombuffer(counts, dtype=np.int64)
    return {name: tables[name].reshape(-1) for name in sorted(tables)}


def chances(tables: dict[str, np.ndarray]) -> np.ndarray:
    """Per language and cell: the logarithm of how much likelier the cell is than by chance."""
    counts = np.stack(list(tables.values())) if tables else np.zeros((1, CELLS))
    return np.log((counts + 0.1) * CELLS / (counts.sum(axis=1, keepdims=True) + 0.1 * CELLS)).astype(np.float32)


def text_scores(texts: pa.Array, logs: np.ndarray) -> np.ndarray:
    """Per text and language, how much better than chance the language explains the text; 0 without letters."""
    cells, bounds = _cells(*_letters(texts))
    scores, held = np.zeros((len(texts), len(logs))), np.flatnonzero(np.diff(bounds))
    if len(held):
        for at, table in enumerate(logs):
            scores[held, at] = np.add.reduceat(table[cells], bounds[held], dtype=np.float64) * BYTE_WEIGHT
    return scores


def language_code(declared: Column) -> Column:
    """The two-letter code of a language tag such as ``en-GB``, else null."""
    code = F.regexp_extract(F.lower(declared), r"^\s*([a-z]{2})(?:[-_].*)?\s*$", 1)
    return F.when(code != "", code)


def identify_languages(
    docs: DataFrame, id_column: str, text: Column, declared: Column, host: Column, suffix: Column, without_text: bool = False
) -> DataFrame:
    """Per row: the id, language, confidence (its posterior) and text_language (from the text alone).

    A text that no language explains better than chance is ``und`` with confidence 0:
    null, empty, signs only, or random letters.  Missing declarations, hosts and suffixes add no
    evidence.  Ties go to the first code.  Repeated rows are judged each.  With ``without_text``, a row
    without letters is judged by its declaration and address, if either is known from texts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column), text.alias("text"), language_code(declared).alias("declared"), host.alias("host"), suffix.alias("suffix"))
    tables = learn_letters(rows.select("text", "declared"))
    names = list(tables) or [UNDETERMINED]
    model = spark.sparkContext.broadcast(chances(tables))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                scores = text_scores(part.column("text"), model.value)
                some, bare = scores.max(axis=1) > 0, ~scores.any(axis=1)
                scores -= scores.max(axis=1, keepdims=True)
                flat = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * len(names), pa.int32()), pa.array(scores.ravel()))
                best = pa.array([names[at] if ok else None for at, ok in zip(scores.argmax(axis=1), some, strict=True)], pa.string())
                kept = [part.column(c) for c in (id_column, "declared", "host", "suffix")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, flat, best, pa.array(bare)], names=[id_column, "declared", "host", "suffix", "scores", "text_language", "bare"]
                )

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join(f"`{c}` {types[c]}" for c in (id_column, "declared", "host", "suffix"))
    exchange.checkpoint_root(spark)
    judged = rows.mapInArrow(judge, f"{schema}, scores array<double>, text_language string, bare boolean").checkpoint()

    # Shares of a host lean on its suffix's, those on the corpus's.
    counted = judged.where("text_language is not null").groupBy("host", "suffix", "text_language").count().checkpoint()
    whole = {r["text_language"]: r["n"] for r in counted.groupBy("text_language").agg(F.sum("count").alias("n")).collect()}
    total = sum(whole.values())
    prior = F.array(*(F.lit((whole.get(name, 0) + 1.0) / (total + len(names))) for name in names))

    def shares(key: str, above: Column | str) -> list[Column]:
        of = [F.coalesce(F.sum(F.when(F.col("text_language") == name, F.col("count"))), F.lit(0)) for name in names]
        return [F.array(*of).alias(f"{key}_counts"), F.sum("count").alias(f"{key}_total")]

    def smoothed(key: str, above: Column) -> Column:
        return F.coalesce(
            F.transform(
                F.arrays_zip(F.col(f"{key}_counts").alias("n"), above.alias("p")),
                lambda x: (x["n"] + SMOOTHING * x["p"]) / (F.col(f"{key}_total") + SMOOTHING),
            ),
            above,
        )

    by_suffix = counted.where("suffix is not null").groupBy("suffix").agg(*shares("suffix", prior))
    by_host = counted.where("host is not null").groupBy("host").agg(*shares("host", prior))
    fused = judged.join(by_suffix, "suffix", "left").withColumn("suffix_share", smoothed("suffix", prior))
    fused = fused.join(by_host, "host", "left").withColumn("host_share", smoothed("host", F.col("suffix_share")))
    said = F.array(*(F.when(F.col("declared") == name, TRUST).when(F.col("declared").isNull(), 1.0).otherwise((1 - TRUST) / max(1, len(names) - 1)) for name in names))
    odds = F.transform(
        F.arrays_zip(F.col("scores").alias("s"), F.col("host_share").alias("p"), said.alias("d")), lambda x: x["s"] + F.log(x["p"]) + F.log(x["d"])
    )
    best = F.array_max("odds")
    weight = F.aggregate("odds", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    known = F.col("text_language").isNotNull()
    if without_text:
        addressed = F.col("suffix_total").isNotNull() | F.col("host_total").isNotNull()
        known |= F.col("bare") & (F.coalesce(F.col("declared").isin(*names), F.lit(False)) | addressed)
    return fused.withColumn("odds", odds).select(
        id_column,
        F.when(known, F.element_at(F.array(*map(F.lit, names)), F.array_position("odds", best).cast("int"))).otherwise(UNDETERMINED).alias("language"),
        F.when(known, 1 / weight).otherwise(0.0).alias("confidence"),
        "text_language",
    )


def identify_document_languages(docs: DataFrame) -> DataFrame:
    """Languages of documents (doc_id, text, lang as declared, source as host)."""
    return identify_languages(docs, "doc_id", F.col("text"), F.col("lang"), F.col("source"), F.lit(None).cast("string"))


def identify_page_languages(pages: DataFrame) -> DataFrame:
    """Languages of web pages (page_id, url, html): main text, the markup's language, and the address's host and suffix."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            markup = batch.pop("html")
            batch["text"] = [main_text(page) for page in markup]
            marks = [_MARKED.search(page or "") for page in markup]
            batch["lang"] = [mark[1] if mark else None for mark in marks]
            yield batch

    exchange.checkpoint_root(pages.sparkSession)
    types = {field.name: field.dataType.simpleString() for field in pages.schema}
    texts = pages.select("page_id", "url", "html").mapInPandas(read, f"page_id {types['page_id']}, url string, text string, lang string").checkpoint()
    host = F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    # A numeric address has no suffix.
    suffix = F.regexp_extract(host, r"\.([^.\d][^.]*)\.?$", 1)
    return identify_languages(
        texts, "page_id", F.col("text"), F.col("lang"), F.when(host != "", host), F.when(suffix != "", suffix), without_text=True
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, in any script."""
    # An id may be missing or repeated, so rows are known by all that is judged.
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text", "lang", "source"))
    found = identify_languages(keyed, "_row_key", F.col("text"), F.col("lang"), F.col("source"), F.lit(None).cast("string"))
    rejected = found.where(F.col("language") == UNDETERMINED).select("_row_key").distinct()
    return keyed.join(rejected, "_row_key", "left_anti").select(docs.columns)
