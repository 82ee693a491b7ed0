"""Reading Parquet footers file by file, on executors.

Reading a folder as one table takes its schema from one footer, so files of
another shape hide behind it.  Here every file's footer is read on the
executors (footers only, never row groups) and reduced to a fingerprint; files
with equal fingerprints have the same shape.  Spark then infers the schema of
one representative file per fingerprint, so the mapping from Parquet to Spark
types is Spark's own and the driver work grows with the number of distinct
shapes, not files.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.session import readable_path


#: Fingerprint of a file whose footer cannot be read, such as a truncated one.
UNREADABLE = "unreadable"


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files of a Parquet folder as Spark's file index lists them."""
    return sorted(spark.read.format("parquet").load(folder).inputFiles())


def _footer_fingerprints():
    def read(batches):
        import hashlib
        from urllib.parse import unquote, urlparse

        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for pdf in batches:
            prints = []
            for uri in pdf["file_path"]:
                parsed = urlparse(uri)
                if parsed.scheme in ("", "file"):
                    fs, path = pafs.LocalFileSystem(), unquote(parsed.path)
                else:
                    fs, path = pafs.FileSystem.from_uri(uri)
                try:
                    with fs.open_input_file(path) as handle:
                        meta = pq.ParquetFile(handle).metadata
                except pa.ArrowInvalid:  # not a whole Parquet file
                    prints.append(UNREADABLE)
                    continue
                spark_schema = (meta.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata", b"")
                columns = [meta.schema.column(i) for i in range(meta.num_columns)]
                layout = "|".join(
                    f"{c.path}:{c.physical_type}:{c.logical_type}:{c.max_definition_level}:{c.max_repetition_level}"
                    for c in columns
                )
                text = spark_schema + b"\n" + layout.encode()
                prints.append(hashlib.sha256(text).hexdigest())
            yield pd.DataFrame({"file_path": pdf["file_path"], "fingerprint": prints})

    return read


def footer_fingerprints(spark: SparkSession, files: "list[str] | DataFrame") -> DataFrame:
    """(file_path, fingerprint) for each file, computed on executors.

    ``files`` is a list of paths or a DataFrame with a ``file_path`` column.
    """
    if isinstance(files, DataFrame):
        paths = files.select("file_path")
    else:
        slices = max(1, min(len(files), spark.sparkContext.defaultParallelism * 4))
        paths = spark.createDataFrame([(f,) for f in files], "file_path string").repartition(slices)
    return paths.mapInPandas(_footer_fingerprints(), "file_path string, fingerprint string")


def shapes(spark: SparkSession, fingerprints: DataFrame) -> dict[str, "object"]:
    """Spark's schema for each distinct fingerprint, read from one file each."""
    reps = fingerprints.where(F.col("fingerprint") != UNREADABLE).groupBy("fingerprint").agg(F.min("file_path").alias("rep")).collect()
    return {r["fingerprint"]: spark.read.parquet(readable_path(r["rep"])).schema for r in reps}
