"""Session-level helpers: where jobs keep their own files, and file-system calls.

Jobs that must materialise intermediate tables (staged copies, streaming
checkpoints, iterative algorithms) write them below the shared folder named
in ``spark.checkpoint.dir``, which must be set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job-owned files, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their intermediate tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tablegate/{label}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; refuses when ``dst`` exists."""
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    if fs.exists(hdst):
        return False
    return bool(fs.rename(hsrc, hdst))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def _hidden(name: str) -> bool:
    # Spark's file readers skip these names.
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly or recursively under ``folder``, skipping hidden and
    ``_``-prefixed entries the way Spark's file readers do."""
    fs, hpath = _fs_and_path(spark, folder)
    out: list[str] = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        rel = str(p.toUri().getPath())[len(str(hpath.toUri().getPath())):]
        if any(_hidden(part) for part in rel.split("/") if part):
            continue
        name = p.getName()
        if name.endswith(suffix):
            out.append(str(p))
    return sorted(out)


def readable_path(file_uri: str) -> str:
    """A path Spark's readers open as exactly this file.

    ``_metadata.file_path`` gives URL-encoded URIs; readers take glob
    patterns, so the decoded path has its glob characters escaped.
    """
    from urllib.parse import unquote

    path = unquote(file_uri)
    return "".join("\\" + ch if ch in "*?[]{}\\" else ch for ch in path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``, hidden ones included."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def recommended_settings(cores: int, shuffle_bytes: int | None = None) -> dict[str, str]:
    """Session settings suited to large curation runs on ``cores`` executor cores.

    Adaptive execution re-plans joins and partition counts from runtime
    sizes and splits skewed join partitions.  It only merges shuffle
    partitions, so the initial count must fit the largest shuffle: about one
    partition per 128 MB of ``shuffle_bytes`` (for a whole-row dedup, the
    table's in-memory size), and at least three per core.  Streaming state
    lives in RocksDB so dedup state can exceed executor memory.  The library
    never sets these itself; pass them to ``SparkSession.builder.config``.
    """
    partitions = max(8, cores * 3)
    if shuffle_bytes:
        partitions = max(partitions, -(-int(shuffle_bytes) // (128 << 20)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
    }


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
