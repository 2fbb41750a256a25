"""Looking values up by a key that very many rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when more than one row in so many has it, so there are fewer hot keys than that.
HOT_SHARE = 1_000


def with_values(rows: DataFrame, key: str, values: DataFrame, count: str) -> DataFrame:
    """Add to each row the columns that ``values`` has for its key.

    ``values`` has one row for each key of ``rows``, null included, and tells in
    ``count`` how many rows have it. Hot keys, fewer than ``HOT_SHARE``, are
    broadcast, so their rows stay where they lie; only the other rows are
    shuffled by key. Both tables are read twice: store them first.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) * HOT_SHARE > total
    keyed = values.withColumnRenamed(key, "looked_up")
    frequent, others = keyed.where(hot).drop(count), keyed.where(~hot).drop(count)
    same = F.col(key).eqNullSafe(F.col("looked_up"))
    found = rows.join(F.broadcast(frequent), same).drop("looked_up")
    rest = rows.join(F.broadcast(frequent.select("looked_up")), same, "left_anti")
    return found.unionByName(rest.join(others, same).drop("looked_up"))
