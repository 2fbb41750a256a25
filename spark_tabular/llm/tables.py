"""Reading corpus tables and keeping intermediate ones where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_tabular.session import run_folder


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared checkpoint folder and read it back.

    This ends its lineage: a lost executor costs only the tasks that read the
    files, and later steps see the true size when they choose a join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
