"""Parquet tables of a data folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of ``<folder>/<name>.parquet``; Catalyst prunes and pushes down."""
    return spark.read.parquet(table_path(folder, name))
