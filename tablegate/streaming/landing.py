"""Streaming routing of landing files and quarantine of export lines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tablegate.functions.exports import parse_export_lines
from tablegate.operators.contracts import footer_verdicts
from tablegate.plans.landing import ROUTING_COLUMNS, routing_decision


def _first_delivery_flags():
    """Per path: the first row ever seen is a delivery, later ones are
    re-deliveries.  State holds one flag per path."""

    def flag(key, batches, state):
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["arrived_ts", "file_id"], kind="stable")
        redelivered = [True] * len(rows)
        if not state.exists and len(rows):
            redelivered[0] = False
            state.update((True,))
        rows["redelivered"] = redelivered
        yield rows

    return flag


def mark_stream_redeliveries(files: DataFrame) -> DataFrame:
    """Add ``redelivered`` to a stream of manifest rows: true when the path
    was seen earlier in the stream."""
    out_schema = T.StructType(files.schema.fields + [T.StructField("redelivered", T.BooleanType())])
    return files.groupBy("path").applyInPandasWithState(
        _first_delivery_flags(),
        outputStructType=out_schema,
        stateStructType="seen boolean",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def route_stream(files: DataFrame, contract: T.StructType) -> DataFrame:
    """Decide each arriving manifest row once: redelivered, unsupported,
    curate or quarantine (with the footer's violations and their count)."""
    marked = footer_verdicts(mark_stream_redeliveries(files), contract, per_row=True)
    return marked.select(*ROUTING_COLUMNS, *routing_decision())


def line_status_stream(lines: DataFrame) -> DataFrame:
    """Status and reason of every line of a stream of raw export lines.

    Filter the result inside ``foreachBatch`` (where each micro-batch arrives
    computed), not in the streaming plan, where a filter on ``status`` would
    be pushed below the parse and repeat it.
    """
    return parse_export_lines(lines).select("line_id", "file_name", "line_no", "status", "reason")
