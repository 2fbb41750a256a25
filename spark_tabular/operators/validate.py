"""Cell validation: find cells that break their column's expected format.

Rules are named per column; each becomes a boolean expression, so checking
a table is one projection. Bad cells go to a quarantine table as
(key, column, value-as-text) rows; the clean table keeps every row with its
bad cells set to null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tabular.functions.columns import (
    BLANK_PATTERN,
    NUMBER_PATTERN,
    is_list_literal,
    is_valid_date,
)

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _rate_ok(c: Column) -> Column:
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, _EDGE_SPACE, ""), "%+$", ""), _EDGE_SPACE, "")
    value = text.try_cast("double")
    return text.rlike(NUMBER_PATTERN) & (value >= 0) & (value <= 100)


def bad_condition(kind: str, c: Column) -> Column:
    """True where a present cell breaks rule ``kind``; never true for null."""
    if kind == "percent":
        missing_like = (c == F.lit("N/A")) | c.rlike(BLANK_PATTERN)
        return c.isNotNull() & ~missing_like & ~_rate_ok(c)
    if kind == "date":
        return c.isNotNull() & ~is_valid_date(c)
    if kind == "list":
        return c.isNotNull() & ~is_list_literal(c)
    if kind == "flag":
        return c.isNotNull() & ~c.isin("t", "f")
    if kind == "nan":
        return F.isnan(c)
    raise ValueError(f"unknown rule {kind!r}")


def _checks(rules: Mapping[str, str], extra: Mapping[str, Column]):
    out = [(name, bad_condition(kind, F.col(name)), F.col(name).cast("string")) for name, kind in rules.items()]
    out += [(name, cond, F.col(name).cast("string")) for name, cond in extra.items()]
    return out


def quarantine(df: DataFrame, key: str | Sequence[str], rules: Mapping[str, str],
               extra: Mapping[str, Column] | None = None) -> DataFrame:
    """(key..., column, value) for every bad cell; NaN reads 'NaN'."""
    keys = [key] if isinstance(key, str) else list(key)
    checks = _checks(rules, extra or {})
    cells = F.array(*[F.when(cond, F.struct(F.lit(name).alias("column"), text.alias("value")))
                      for name, cond, text in checks])
    flagged = df.select(*keys, F.filter(cells, lambda s: s.isNotNull()).alias("bad"))
    return flagged.select(*keys, F.explode("bad").alias("b")).select(*keys, "b.column", "b.value")


def clean(df: DataFrame, rules: Mapping[str, str], extra: Mapping[str, Column] | None = None) -> DataFrame:
    """The same rows with every bad cell set to null."""
    conds = {name: cond for name, cond, _ in _checks(rules, extra or {})}
    return df.select(*[F.when(conds[c], F.lit(None)).otherwise(F.col(c)).alias(c) if c in conds else F.col(c)
                       for c in df.columns])


def nan_rules(df: DataFrame) -> dict[str, str]:
    """A NaN check for every double column of ``df``."""
    return {f.name: "nan" for f in df.schema if f.dataType.typeName() == "double"}
