"""The corpus operators applied to whole tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm import (
    decontamination,
    digest_index,
    language,
    language_model,
    line_dedup,
    main_text,
    mixture,
    neighbours,
    repeated_text,
    similar_documents,
    target_sampling,
    web_archive,
)
from tablegate.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identify_document_languages(_table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page."""
    return language.identify_page_languages(_table(spark, data_dir, "pages"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; one in five, by its id's checksum, is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(_table(spark, data_dir, "documents"), held_out)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken when sources are mixed to their target weights."""
    return mixture.mix_sources(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, as read back from WARC archives through their index."""
    captures = web_archive.archive_pages(_table(spark, data_dir, "pages"), new_work_dir(spark, "warc"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file", "offset", "length")


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    return repeated_text.remove_repeated_passages(_table(spark, data_dir, "documents")).drop("kept_text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, among all vectors."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links between those that share nine tenths of their three-word runs."""
    return similar_documents.similar_components(_table(spark, data_dir, "documents"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each text stays, by a persistent index of text digests."""
    return digest_index.keep_newest(_table(spark, data_dir, "documents"), new_work_dir(spark, "digests"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words are like those of the benchmark."""
    documents, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return target_sampling.draw_like_targets(documents, items).select("doc_id", "n_features", "weight", "score", "rank")
