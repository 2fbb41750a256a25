"""Sources and sinks: headed CSV with null tokens, parquet tables."""

from spark_tabular.sources.csv import (
    NULL_TOKENS,
    read_predictions,
    read_table,
    write_predictions,
    write_table,
)
from spark_tabular.sources.tables import read_parquet_table, table_path

__all__ = [
    "NULL_TOKENS",
    "read_parquet_table",
    "read_predictions",
    "read_table",
    "table_path",
    "write_predictions",
    "write_table",
]
