"""Rename a column and tag it as modified in its metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The metadata key and text that mark a curated column as modified.
MODIFIED_TAG = {"tag": "this column has been modified"}


def _q(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new``; position, type, values and metadata stay.

    Fails when ``old`` is absent or ``new`` already exists (names compared
    exactly; a case variant of ``new`` is refused too, since Spark resolves
    names without regard to case by default).
    """
    if old not in df.columns:
        raise ValueError(f"column {old!r} not found")
    if any(c.lower() == new.lower() for c in df.columns if c != old):
        raise ValueError(f"column {new!r} already exists")
    return df.select(*[_q(c).alias(new) if c == old else _q(c) for c in df.columns])


def tag_column(df: DataFrame, name: str, metadata: dict | None = None, replace: bool = True) -> DataFrame:
    """Set the metadata of column ``name``.

    With ``replace`` (the default) the metadata becomes exactly ``metadata``
    (the modified tag when not given) and earlier keys are dropped; otherwise
    the keys are merged into the existing metadata.  Other columns keep theirs.
    """
    if name not in df.columns:
        raise ValueError(f"column {name!r} not found")
    md = dict(MODIFIED_TAG if metadata is None else metadata)
    if not replace:
        md = {**df.schema[name].metadata, **md}
    return df.select(*[_q(c).alias(c, metadata=md) if c == name else _q(c) for c in df.columns])
