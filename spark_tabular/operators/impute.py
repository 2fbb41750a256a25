"""Missing-value fills. Missing means null, or NaN in a double column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_tabular.operators.frame import double_columns
from spark_tabular.operators.stats import exact_medians, modes


def _present(df: DataFrame, c: str) -> F.Column:
    if c in set(double_columns(df)):
        return F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c))
    return F.col(c)


def apply_fills(df: DataFrame, values: Mapping[str, object], as_double: Sequence[str] = ()) -> DataFrame:
    """Replace missing cells by fixed values in one projection.

    Columns in ``as_double`` are cast to double first; the others keep their
    type. A None value leaves the column's missing cells missing.
    """
    doubles = set(double_columns(df))
    as_double = set(as_double)
    out = []
    for c in df.columns:
        if c not in values and c not in as_double:
            out.append(F.col(c))
            continue
        x = _present(df, c) if c in doubles else F.col(c)
        if c in as_double:
            x = x.cast("double")
        v = values.get(c)
        out.append((x if v is None else F.coalesce(x, F.lit(v))).alias(c))
    return df.select(*out)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Missing cells of each named column become the given constant."""
    missing = [c for c in values if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    typed = {}
    for f in df.schema:
        if f.name in values:
            v = values[f.name]
            if isinstance(f.dataType, (T.LongType, T.IntegerType)) and isinstance(v, (int, float)):
                typed[f.name] = int(v)
            elif isinstance(f.dataType, (T.DoubleType, T.FloatType)) and isinstance(v, (int, float)):
                typed[f.name] = float(v)
            else:
                typed[f.name] = v
    return apply_fills(df, typed)


def median_values(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    return exact_medians(df, cols)


def fill_median(df: DataFrame, cols: Sequence[str], medians: Mapping[str, float | None] | None = None) -> DataFrame:
    """Missing cells take the column's exact median; the columns become double."""
    medians = median_values(df, cols) if medians is None else medians
    return apply_fills(df, {c: medians.get(c) for c in cols}, as_double=cols)


def mode_values(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    return modes(df, cols, value_type="string")


def fill_mode(df: DataFrame, cols: Sequence[str], fills: Mapping[str, object] | None = None) -> DataFrame:
    """Null cells take the column's most frequent value (ties: the smallest)."""
    fills = mode_values(df, cols) if fills is None else fills
    return apply_fills(df, {c: fills.get(c) for c in cols})


def fill_by_type(df: DataFrame, cols: Sequence[str], text: str = "No Review", number: float = 0) -> DataFrame:
    """Text columns' missing cells become ``text``; numeric ones become ``number``."""
    kinds = {f.name: f.dataType for f in df.schema}
    values = {}
    for c in cols:
        dt = kinds[c]
        if isinstance(dt, T.StringType):
            values[c] = text
        elif isinstance(dt, (T.LongType, T.IntegerType)):
            values[c] = int(number)
        else:
            values[c] = float(number)
    return apply_fills(df, values)
