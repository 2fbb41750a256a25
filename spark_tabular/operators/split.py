"""Repeatable holdout splits and cross-validation folds.

A row's side or fold is a pure function of its key and a seed: the first
eight hex digits of md5('<key>:<seed>') read as an integer. It does not
depend on partitioning or row order, needs no shuffle, and all copies of a
repeated row land together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_hash(key: str | Column, seed: int) -> Column:
    """A 32-bit unsigned integer from md5 of '<key>:<seed>'."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(k.cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def key_unit(key: str | Column, seed: int) -> Column:
    """Uniform in [0, 1) from the key hash."""
    return key_hash(key, seed) / F.lit(4294967296.0)


def side_expr(key: str | Column, test_size: float = 0.2, seed: int = 42) -> Column:
    return F.when(key_unit(key, seed) < F.lit(float(test_size)), F.lit("test")).otherwise(F.lit("train"))


def holdout(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``side`` ('train' or 'test'); unstratified, sizes approximate."""
    return df.withColumn("side", side_expr(key, test_size, seed))


def fold_expr(key: str | Column, k: int = 10, seed: int = 2023) -> Column:
    return F.pmod(key_hash(key, seed), F.lit(k)).cast("int")


def assign_folds(df: DataFrame, key: str, k: int = 10, seed: int = 2023) -> DataFrame:
    """Adds ``fold`` in 0..k-1; disjoint, covering, unstratified."""
    return df.withColumn("fold", fold_expr(key, k, seed))
