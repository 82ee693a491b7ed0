"""Replacing the rows of stored Parquet files, one file at a time.

A file's new content is written beside it first and then renamed over it.  The rename is
one step on file systems that offer it, so a reader finds the old file or the new one, and
a run that stops leaves every file whole.  No file goes missing: one without rows left is
replaced by an empty one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.session import checkpoint_root, delete_own_path, readable_path
from tablegate.sources.footers import UNREADABLE, footer_fingerprints


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path) of every Parquet file below a folder, in hidden folders too."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    found, files = [], root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    while files.hasNext():
        path = files.next().getPath()
        if path.getName().endswith(".parquet"):
            found.append((path.toUri().toString(),))
    return spark.createDataFrame(found, "file_path string")


def rename_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file onto another, which it replaces in one step."""
    jvm = spark.sparkContext._jvm
    path = lambda uri: jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(path(source), path(target), options)


def _one_shape(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.parquet(*(readable_path(path) for path in paths))


def remove_matching(folder: str, gone: DataFrame, key: str, at_once: int = 10_000) -> int:
    """Rewrite the files below ``folder`` that hold rows whose ``key`` is in ``gone``, without these rows.

    ``gone`` has one column.  Keys compare as they do in a join; null matches nothing.  Files without
    that column are left alone, and so are unreadable ones.  Hidden files count too, as
    stopped runs may have left some.  Returns the number of rows removed.  Running it again
    removes nothing; after a stop it goes on where it was.
    """
    spark = gone.sparkSession
    checkpoint_root(spark)
    gone = gone.toDF("_gone").where("_gone is not null").distinct().checkpoint()
    prints = footer_fingerprints(spark, stored_files(spark, folder).repartition(spark.sparkContext.defaultParallelism)).checkpoint()
    removed = 0
    for (shape,) in prints.where(F.col("fingerprint") != UNREADABLE).select("fingerprint").distinct().collect():
        paths = [row.file_path for row in prints.where(F.col("fingerprint") == shape).select("file_path").toLocalIterator()]
        for start in range(0, len(paths), at_once):
            rows = _one_shape(spark, paths[start : start + at_once])
            if key in rows.columns:
                removed += _rewrite(spark, rows, gone, key, f"{folder.rstrip('/')}/.rewritten-{uuid.uuid4().hex[:12]}")
    return removed


def _rewrite(spark: SparkSession, rows: DataFrame, gone: DataFrame, key: str, staging: str) -> int:
    path: Column = F.col("_metadata.file_path")
    hit = rows.select(F.col(key).alias("_key"), path.alias("_file")).join(gone, F.col("_key") == F.col("_gone"), "left_semi")
    hit = hit.groupBy("_file").agg(F.count("*").alias("n")).checkpoint()
    # Files are rewritten one for one, so each one's rows go to one task and one new file.
    files = [(row._file, row.n) for row in hit.toLocalIterator()]
    if not files:
        return 0
    numbered = spark.createDataFrame([(name, number) for number, (name, _) in enumerate(files)], "_file string, _number long")
    touched = _one_shape(spark, [name for name, _ in files])
    kept = touched.select("*", path.alias("_file")).join(gone, F.col(key) == F.col("_gone"), "left_anti").join(numbered, "_file").drop("_file")
    kept.repartition(len(files), "_number").write.partitionBy("_number").parquet(staging)
    for number, (name, _) in enumerate(files):
        new = f"{staging}/_number={number}"
        written = _data_files(spark, new)
        if not written:
            touched.limit(0).coalesce(1).write.parquet(f"{staging}/empty-{number}")
            written = _data_files(spark, f"{staging}/empty-{number}")
        if len(written) != 1:
            raise RuntimeError(f"{name} was rewritten as {len(written)} files; is spark.sql.files.maxRecordsPerFile set?")
        rename_over(spark, written[0], name)
    delete_own_path(spark, staging)
    return sum(n for _, n in files)


def _data_files(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(root):
        return []
    return [str(s.getPath().toUri()) for s in system.listStatus(root) if s.getPath().getName().endswith(".parquet")]
