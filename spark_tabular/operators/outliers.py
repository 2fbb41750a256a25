"""Outliers: values more than k sample deviations from their column's mean.

Bounds are fitted in one aggregate pass and then applied as literals, so
neither listing nor replacing outliers needs a join or a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tabular.operators.stats import exact_medians, moments, present


def outlier_bounds(df: DataFrame, cols: Sequence[str], k: float = 3.0) -> dict[str, tuple[float, float] | None]:
    m = moments(df, cols)
    out = {}
    for c in cols:
        mean, sd = m[c]["mean"], m[c]["std"]
        out[c] = None if mean is None or sd is None else (mean - k * sd, mean + k * sd)
    return out


def find_outliers(df: DataFrame, cols: Sequence[str], key: str, k: float = 3.0) -> DataFrame:
    """(key, column, value, lower, upper) for each value strictly outside its bounds."""
    bounds = outlier_bounds(df, cols, k)
    cells = []
    for c, b in bounds.items():
        if b is None:
            continue
        lo, hi = b
        x = present(df, c)
        cells.append(F.when((x < F.lit(lo)) | (x > F.lit(hi)), F.struct(
            F.lit(c).alias("column"), x.alias("value"), F.lit(lo).alias("lower"), F.lit(hi).alias("upper"))))
    if not cells:
        return df.sparkSession.createDataFrame(
            [], f"{key} bigint, column string, value double, lower double, upper double")
    flagged = df.select(F.col(key), F.filter(F.array(*cells), lambda s: s.isNotNull()).alias("cells"))
    return flagged.select(key, F.explode("cells").alias("c")).select(key, "c.*")


def replace_outliers(df: DataFrame, cols: Sequence[str], k: float = 3.0, keep: Sequence[str] = ()) -> DataFrame:
    """Values strictly outside the bounds become the column's exact median.

    Mean, deviation and median are all taken before any replacement, with
    the outliers included; one pass, no repetition. Columns become double.
    """
    bounds = outlier_bounds(df, cols, k)
    medians = exact_medians(df, cols)
    out = []
    for c in cols:
        x = present(df, c)
        b = bounds[c]
        if b is None:
            out.append(x.alias(c))
        else:
            out.append(F.when((x < F.lit(b[0])) | (x > F.lit(b[1])), F.lit(medians[c])).otherwise(x).alias(c))
    return df.select(*keep, *out)
