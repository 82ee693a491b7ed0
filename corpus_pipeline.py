"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's input.  All but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.llm import decontamination, language, line_dedup, mixture, similar_documents
from tablegate.session import new_work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that can be told."""
    return language.keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents that have nothing else."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.where(r"n_lines_removed = 0 or text rlike '\\S'").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return similar_documents.keep_one_of_each_group(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole documents up to each source's target, with their number of copies."""
    return mixture.mix_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_items),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
