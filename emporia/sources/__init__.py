"""Readers and writers: landed tables, typed and inferred CSV, JSON sections, Parquet sinks."""

from emporia.sources.csv import apply_text_schema, read_csv_inferred, read_csv_typed, write_csv
from emporia.sources.json import read_json_sections
from emporia.sources.parquet import (
    csv_to_parquet,
    read_date_range,
    rebalance,
    write_parquet,
    write_parquet_zstd,
    write_partitioned,
)
from emporia.sources.tables import ROW_ORDER, drop_row_order, read_table, row_order, table_path

__all__ = [
    "ROW_ORDER",
    "apply_text_schema",
    "csv_to_parquet",
    "drop_row_order",
    "read_csv_inferred",
    "read_csv_typed",
    "read_date_range",
    "read_json_sections",
    "read_table",
    "rebalance",
    "row_order",
    "table_path",
    "write_csv",
    "write_parquet",
    "write_parquet_zstd",
    "write_partitioned",
]
