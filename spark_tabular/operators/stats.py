"""Whole-table statistics: counts, moments, exact and approximate medians, modes.

All statistics ignore missing cells (null, or NaN in double columns) and count
repeated rows each time. Only per-column results reach the driver.

Exact medians are selected by counting: all columns share wide passes that count
the values in a range around each column's middle, until the range is down to a
bounded number of values. No pass unpivots the table or sorts a column.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tabular.operators.frame import double_columns, to_long
from spark_tabular.session import wide_rows

# The block functions below run on executors; ship them by value so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def present(df: DataFrame, c: str) -> F.Column:
    """Column ``c`` as double with NaN turned into null."""
    x = F.col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def shape(df: DataFrame) -> tuple[int, int]:
    """Row and column counts."""
    return df.count(), len(df.columns)


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows taken together; rows: n, mean, squared deviations, min, max."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    delta = b[1] - a[1]
    return np.stack([n, a[1] + delta * share, a[2] + b[2] + delta**2 * a[0] * share, np.fmin(a[3], b[3]), np.fmax(a[4], b[4])])


def _column_moments(x: np.ndarray) -> np.ndarray:
    """Moments of each row of ``x``, a column of the table; NaN counts as missing."""
    held = ~np.isnan(x)
    n = np.maximum(held.sum(axis=1), 1)
    mean = np.where(held, x, 0.0).sum(axis=1) / n
    apart = np.where(held, x - mean[:, None], 0.0)
    rest = apart.sum(axis=1)  # what rounding left of the mean
    squares = (apart**2).sum(axis=1) - rest**2 / n
    return np.stack([held.sum(axis=1), mean + rest / n, squares, np.fmin.reduce(x, axis=1), np.fmax.reduce(x, axis=1)])


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Per column in one pass: n, mean, sample and population deviation, min, max.

    Each task folds its rows, a block at a time, into one small array of moments
    around the mean; the arrays are merged as a tree.
    """
    cols = list(cols)
    if not cols:
        return {}
    def partial(batches):
        import pyarrow as pa

        total = None
        for b in batches:
            if b.num_rows:
                found = _column_moments(np.stack([b.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(b.num_columns)]))
                total = found if total is None else _merged(total, found)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"moments": pa.array([total.ravel()], pa.list_(pa.float64()))})

    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    empty = np.zeros((5, len(cols)))
    empty[3:] = np.nan
    with wide_rows(df.sparkSession):
        parts = values.mapInArrow(partial, "moments array<double>").rdd.map(lambda r: np.array(r["moments"]).reshape(5, -1))
        total = parts.treeAggregate(empty, _merged, _merged)
    out = {}
    for c, (n, mean, squares, low, high) in zip(cols, total.T.tolist()):
        if low == high:
            mean, squares = low, 0.0  # not the rounding error of a sum
        out[c] = {
            "n": int(n),
            "mean": mean if n else None,
            "std": math.sqrt(squares / (n - 1)) if n >= 2 else None,
            "std_pop": math.sqrt(squares / n) if n else None,
            "min": low if n else None,
            "max": high if n else None,
        }
    return out


@dataclass
class _Search:
    """Where one column's middle ranks ``first`` and ``last`` (from 0) are looked for.

    ``low`` and ``high`` are values of the column, or infinite where a side is open.
    """

    n: int
    low: float = -math.inf
    high: float = math.inf

    @property
    def ranks(self) -> tuple[int, int]:
        return (self.n - 1) // 2, self.n // 2


def exact_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 1000, max_bracket: int = 10000) -> dict[str, float | None]:
    """Exact median of each column; an even count averages the middle two.

    A sketch gives every column a range around its middle. Ends that are equal are
    the median, as in most columns with repeated values. For the others one wide
    pass counts the values below, on and between the ends. A range with more than
    ``max_bracket`` values between its ends is narrowed by a sketch of its own
    and counted again; the values of a smaller one are fetched. All columns share
    each pass, and each narrowing leaves about four values in ``accuracy``. A
    column with no present value gets None.
    """
    cols = list(cols)
    if not cols:
        return {}
    values = df.select(*[present(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    row = values.agg(
        *[F.count(f"v{i}").alias(f"n{i}") for i in range(len(cols))],
        *[_around(F.col(f"v{i}"), 0.5, 0.5, accuracy).alias(f"q{i}") for i in range(len(cols))],
    ).first()
    searches = {i: _Search(row[f"n{i}"], *row[f"q{i}"]) for i in range(len(cols)) if row[f"n{i}"]}
    found: dict[int, float] = {}
    while True:
        # The sketch errs by half the margin at most, so all values between equal ends are equal.
        found |= {i: s.low for i, s in searches.items() if s.low == s.high}
        searches = {i: s for i, s in searches.items() if i not in found}
        if not searches:
            return {c: found.get(i) for i, c in enumerate(cols)}
        fetched, narrowed = {}, {}
        for i, counts in _range_counts(values, searches).items():
            search = searches[i]
            picked = [_on_end(search, counts, r) for r in search.ranks]
            if None not in picked:
                found[i] = sum(picked) / 2.0
            elif search.ranks[0] < counts.below:
                # The sketch missed the middle (it should not), so it lies below the range ...
                searches[i], narrowed[i] = _Search(search.n, high=search.low), _Counts(0, 0, counts.below, 0)
            elif search.ranks[1] >= sum(counts):
                # ... or above it.
                searches[i], narrowed[i] = _Search(search.n, low=search.high), _Counts(sum(counts) - 1, 1, search.n - sum(counts), 0)
            else:
                (fetched if counts.between <= max_bracket else narrowed)[i] = counts
        if fetched:
            for i, inside in _values_between(values, {i: searches[i] for i in fetched}).items():
                search, counts = searches[i], fetched[i]
                picked = [_on_end(search, counts, r) for r in search.ranks]
                found[i] = sum(inside[r - counts.below - counts.low] if v is None else v
                               for r, v in zip(search.ranks, picked, strict=True)) / 2.0
        searches = _narrowed(values, {i: searches[i] for i in narrowed}, narrowed, accuracy)


class _Counts(NamedTuple):
    """Values below a range, equal to its low end, strictly between the ends, and equal to its high end."""

    below: int
    low: int
    between: int
    high: int


def _around(x: F.Column, first: float, last: float, accuracy: int) -> F.Column:
    """Two values between which the given shares of x lie, for certain within the sketch's error."""
    margin = 2.0 / accuracy
    return F.percentile_approx(x, [max(0.0, first - margin), min(1.0, last + margin)], accuracy)


def _between(i: int, search: _Search) -> F.Column:
    x = F.col(f"v{i}")
    return ((x > F.lit(search.low)) | F.lit(search.low == -math.inf)) & ((x < F.lit(search.high)) | F.lit(search.high == math.inf))


def _range_counts(values: DataFrame, searches: Mapping[int, _Search]) -> dict[int, _Counts]:
    aggs = []
    for i, s in searches.items():
        x = F.col(f"v{i}")
        wanted = {"b": x < s.low, "l": (x == s.low) & F.lit(s.low > -math.inf), "m": _between(i, s), "h": (x == s.high) & F.lit(s.high < math.inf)}
        aggs += [F.count_if(condition).alias(f"{name}{i}") for name, condition in wanted.items()]
    row = values.agg(*aggs).first()
    return {i: _Counts(*(row[f"{name}{i}"] for name in "blmh")) for i in searches}


def _on_end(search: _Search, counts: _Counts, rank: int) -> float | None:
    """The value of a rank that falls on an end of the range."""
    if counts.below <= rank < counts.below + counts.low:
        return search.low
    if 0 <= rank - counts.below - counts.low - counts.between < counts.high:
        return search.high
    return None


def _values_between(values: DataFrame, searches: Mapping[int, _Search]) -> dict[int, list[float]]:
    """The sorted values strictly inside each range; only these cells leave their rows."""
    cells = [F.when(_between(i, s), F.struct(F.lit(i).alias("i"), F.col(f"v{i}").alias("v"))) for i, s in searches.items()]
    inside = values.select(F.explode(F.array_compact(F.array(*cells))).alias("cell")).select("cell.*")
    return {r["i"]: sorted(r["v"]) for r in inside.groupBy("i").agg(F.collect_list("v").alias("v")).collect()}


def _narrowed(values: DataFrame, searches: Mapping[int, _Search], counts: Mapping[int, _Counts], accuracy: int) -> dict[int, _Search]:
    """Each range cut down to what surrounds the middle ranks; an end that holds one of them stays."""
    if not searches:
        return {}
    shares = {i: [(r - counts[i].below - counts[i].low) / counts[i].between for r in s.ranks] for i, s in searches.items()}
    row = values.agg(*[
        _around(F.when(_between(i, s), F.col(f"v{i}")), max(shares[i][0], 0.0), min(shares[i][1], 1.0), accuracy).alias(f"q{i}")
        for i, s in searches.items()]).first()
    return {i: _Search(s.n, s.low if shares[i][0] < 0 else row[f"q{i}"][0], s.high if shares[i][1] >= 1 else row[f"q{i}"][1])
            for i, s in searches.items()}


def approx_medians(df: DataFrame, cols: Sequence[str], rank_error: float = 0.001) -> dict[str, float | None]:
    """A present value of each column whose rank is within rank_error * n of n/2."""
    accuracy = max(10000, int(math.ceil(4.0 / rank_error)))
    row = df.agg(*[F.percentile_approx(present(df, c), 0.5, accuracy).alias(f"m{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def modes(df: DataFrame, cols: Sequence[str], value_type: str = "string") -> dict[str, object]:
    """Most frequent present value per column; ties go to the smallest value.

    Counts come from a grouped aggregation on (column, value), which combines
    map-side, so a value held by a third of all rows makes no hot task.
    """
    cols = list(cols)
    if not cols:
        return {}
    doubles = set(double_columns(df))
    long = to_long(df, cols, value_type=value_type).where(F.col("value").isNotNull())
    if value_type == "double" and doubles:
        long = long.where(~F.isnan("value"))
    counts = long.groupBy("column", "value").count()
    best = counts.groupBy("column").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("m"))
    found = {r["column"]: r["m"]["value"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: n, mean, stddev (sample), median, mode, min, max."""
    spark = df.sparkSession
    m = moments(df, cols)
    med = exact_medians(df, cols)
    mo = modes(df, cols, value_type="double")
    rows = []
    for c in cols:
        s = m[c]
        rows.append((c, s["n"], s["mean"], s["std"], med[c], mo[c], s["min"], s["max"]))
    return spark.createDataFrame(
        rows,
        "column string, n bigint, mean double, stddev double, median double, mode double, min double, max double",
    )


def missing_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column of ``df``: null cells, NaN cells (doubles), blank cells (text)."""
    from spark_tabular.functions.columns import BLANK_PATTERN
    from spark_tabular.operators.frame import string_columns

    doubles, strings = set(double_columns(df)), set(string_columns(df))
    aggs = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"u{i}"))
        aggs.append((F.count(F.when(F.isnan(F.col(c)), 1)) if c in doubles else F.lit(0).cast("bigint")).alias(f"a{i}"))
        aggs.append((F.count(F.when(F.col(c).rlike(BLANK_PATTERN), 1)) if c in strings
                     else F.lit(0).cast("bigint")).alias(f"b{i}"))
    wide = df.agg(*aggs)
    triples = ", ".join(f"'{c}', u{i}, a{i}, b{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr(f"stack({len(df.columns)}, {triples}) as (column, nulls, nans, blanks)") \
        .select(F.lit(table).alias("table"), "column",
                F.col("nulls").cast("bigint"), F.col("nans").cast("bigint"), F.col("blanks").cast("bigint"))
