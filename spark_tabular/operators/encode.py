"""Encoders learned from data: t/f flags, one-hot categories, list tokens.

Fitting returns small driver-side values (a column list, a category
list, n tokens); applying them is a projection with those values as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tabular.functions.columns import list_elements

TRUE, FALSE = "t", "f"


def flag_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, int]]:
    """Per column in one pass: cells equal to 't', to 'f', present cells, all rows."""
    if not cols:
        return {}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.when(F.col(c) == TRUE, 1)).alias(f"t{i}"),
                 F.count(F.when(F.col(c) == FALSE, 1)).alias(f"f{i}"),
                 F.count(F.col(c)).alias(f"p{i}")]
    row = df.agg(*aggs).first()
    return {c: {"t": row[f"t{i}"], "f": row[f"f{i}"], "present": row[f"p{i}"], "rows": row["rows"]}
            for i, c in enumerate(cols)}


def is_flag(counts: Mapping[str, int], fill: object = None) -> bool:
    """Whether the column's value set, after filling nulls with ``fill``, is exactly {t, f}.

    Null counts as a value of its own unless it is filled.
    """
    has_null = counts["rows"] > counts["present"]
    other = counts["present"] - counts["t"] - counts["f"]
    filled = has_null and fill is not None
    values = set()
    if counts["t"]:
        values.add(TRUE)
    if counts["f"]:
        values.add(FALSE)
    if other:
        values.add("other")
    if filled:
        values.add(fill if fill in (TRUE, FALSE) else "other")
    elif has_null:
        values.add(None)
    return values == {TRUE, FALSE}


def detect_flags(df: DataFrame, candidates: Sequence[str], fills: Mapping[str, object] | None = None) -> list[str]:
    """The candidate text columns whose values are exactly {t, f} (after fills)."""
    fills = fills or {}
    counts = flag_counts(df, candidates)
    return [c for c in candidates if is_flag(counts[c], fills.get(c))]


def flag_expr(c: str) -> Column:
    """'t' -> 1, 'f' -> 0, anything else null."""
    return F.when(F.col(c) == TRUE, F.lit(1)).when(F.col(c) == FALSE, F.lit(0))


def one_hot_categories(df: DataFrame, col: str, most: int = 10_000) -> list[str]:
    """Sorted distinct present values, each to become a column.

    More than ``most`` are an error, found without fetching them all: such a
    column needs a ``CategoryDictionary``.
    """
    found = [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().limit(most + 1).collect()]
    if len(found) > most:
        raise ValueError(f"{col} has more than {most} categories; encode it with a CategoryDictionary")
    return sorted(found)


def one_hot_exprs(col: str, categories: Sequence[str], prefix: str | None = None) -> list[Column]:
    """One 0/1 column '<prefix>_<value>' per category; null gives all zeros."""
    prefix = col if prefix is None else prefix
    return [F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}_{v}")
            for v in categories]


def first_tokens(df: DataFrame, col: str, order: Sequence[str], n: int = 3) -> list[str]:
    """The first ``n`` distinct list elements met reading rows by ``order``.

    Each token's first sighting is the minimum of (order..., position in
    list) over its occurrences: a grouped aggregation over the few distinct
    tokens, combined map-side, then a top-n of that small result.
    """
    exploded = df.select(*order, F.posexplode_outer(list_elements(col)).alias("pos", "token")) \
        .where(F.col("token").isNotNull())
    first = exploded.groupBy("token").agg(F.min(F.struct(*order, "pos")).alias("first"))
    return [r["token"] for r in first.orderBy("first").limit(n).collect()]


def multi_hot_exprs(col: str, tokens: Sequence[str], prefix: str, match: str = "substring") -> list[Column]:
    """One 0/1 column per token: does the row's list hold it?

    ``match="substring"`` tests the raw text (so 'email' matches
    'work_email'); ``match="element"`` tests the parsed elements. Null text
    counts as an empty list.
    """
    raw = F.coalesce(F.col(col), F.lit("[]"))
    out = []
    for t in tokens:
        if match == "substring":
            hit = raw.contains(t)
        elif match == "element":
            hit = F.coalesce(F.array_contains(list_elements(raw), t), F.lit(False))
        else:
            raise ValueError(f"unknown match mode {match!r}")
        out.append(hit.cast("int").alias(f"{prefix}{t}"))
    return out
