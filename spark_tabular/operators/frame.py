"""Projections and row filters over whole tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove named columns; naming a column the table lacks is an error."""
    cols = list(cols)
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise KeyError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*cols)


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def keep_numeric(df: DataFrame, key: str | None = None) -> DataFrame:
    """Drop every text column, keeping the key and all numeric columns in order."""
    keep = [f.name for f in df.schema
            if f.name == key or isinstance(f.dataType, NUMERIC_TYPES)]
    return df.select(*keep)


def select_features(df: DataFrame, features: Sequence[str] | None, label: str, key: str | None = None) -> DataFrame:
    """An explicit feature list, or every column but the label and key."""
    if features is None:
        features = [c for c in df.columns if c not in (label, key)]
    return df.select(*([key] if key else []), *features, label)


def missing_condition(df: DataFrame, cols: Sequence[str] | None = None):
    """A boolean column: true when any of ``cols`` is null or NaN."""
    doubles = set(double_columns(df))
    cols = list(df.columns if cols is None else cols)
    cond = F.lit(False)
    for c in cols:
        cell = F.col(c).isNull()
        if c in doubles:
            cell = cell | F.isnan(F.col(c))
        cond = cond | cell
    return cond


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null (or NaN, in double columns) in any given column."""
    return df.where(~missing_condition(df, subset))


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Every NaN of a double column becomes null; one projection."""
    doubles = set(double_columns(df))
    return df.select(*[
        (F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c) if c in doubles else F.col(c))
        for c in df.columns
    ])


def dedupe_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies.

    A hash shuffle on the key; copies are few per key, so no task is hot.
    """
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def to_long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), name: str = "column",
            value: str = "value", value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` to (ids..., name, value) rows, value cast to one type."""
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), name, value)
