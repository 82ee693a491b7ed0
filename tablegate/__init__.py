"""tablegate: schema-gated curation of landing tables on Spark.

A landing batch (Parquet, CSV or JSON Lines) is checked against a schema
contract written in Spark's own schema JSON form, one column is renamed and
tagged in its metadata, repeated rows are removed and the result is written
as Parquet.  Around that job sit the pieces a data team needs to run it every
day: contract registries, per-file audits, quarantine of malformed export
lines, incremental and keyed merges, streaming variants and reports.

Every function takes and returns DataFrames (or paths) and is planned by
Catalyst; table rows never pass through the driver.
"""

from tablegate.operators.columns import rename_column, tag_column, MODIFIED_TAG
from tablegate.operators.dedup import distinct_rows
from tablegate.operators.filters import filter_id_threshold, sql_view
from tablegate.operators.contracts import (
    ContractViolation,
    load_contract,
    validate_schema,
    require_schema,
    export_contract,
)
from tablegate.sources.files import read_table
from tablegate.sources.sinks import write_table

__all__ = [
    "MODIFIED_TAG",
    "ContractViolation",
    "distinct_rows",
    "export_contract",
    "filter_id_threshold",
    "load_contract",
    "read_table",
    "rename_column",
    "require_schema",
    "sql_view",
    "tag_column",
    "validate_schema",
    "write_table",
]
