"""Min-max scaling and standardization with whole-table statistics.

Fitting is one aggregate pass; applying is one projection with the fitted
statistics as literals, so scoring a row never depends on other rows.
A column whose present values are all equal scales to 0; nulls pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tabular.operators.stats import moments, present


def fit_min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    m = moments(df, cols)
    return {c: (m[c]["min"], m[c]["max"]) for c in cols}


def min_max_expr(c: str, lo: float | None, hi: float | None) -> F.Column:
    x = F.col(c).cast("double")
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def min_max_scale(df: DataFrame, cols: Sequence[str], bounds: Mapping | None = None) -> DataFrame:
    """(x - min) / (max - min); a constant column gives 0."""
    bounds = fit_min_max(df, cols) if bounds is None else bounds
    return df.select(*[min_max_expr(c, *bounds[c]).alias(c) if c in bounds else F.col(c) for c in df.columns])


def fit_standardizer(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> dict[str, tuple[float | None, float | None]]:
    """Mean and deviation per column (population for ddof=0, sample for ddof=1)."""
    m = moments(df, cols)
    key = "std_pop" if ddof == 0 else "std"
    return {c: (m[c]["mean"], m[c][key]) for c in cols}


def standard_expr(c: str, mean: float | None, std: float | None, src: F.Column | None = None) -> F.Column:
    x = F.col(c).cast("double") if src is None else src
    x = F.when(F.isnan(x), F.lit(None)).otherwise(x)
    if mean is None:
        return F.lit(None).cast("double")
    if std is None or std == 0 or not (std == std):
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def standardize(df: DataFrame, cols: Sequence[str], ddof: int = 0, stats: Mapping | None = None,
                keep: Sequence[str] = ()) -> DataFrame:
    """(x - mean) / deviation for ``cols``; other kept columns pass through."""
    stats = fit_standardizer(df, cols, ddof) if stats is None else stats
    return df.select(*keep, *[standard_expr(c, *stats[c]).alias(c) for c in cols])


__all__ = ["fit_min_max", "fit_standardizer", "min_max_expr", "min_max_scale", "present",
           "standard_expr", "standardize"]
