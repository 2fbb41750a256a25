"""Latest version per key, and merging newer versions into a current table.

"Latest" is the maximum of a struct that starts with the ordering columns,
so it is an ordinary grouped aggregation, combined map-side, and a late, older
version never beats a newer one. Merging is the same maximum
over the union of the current table and the updates: applying a batch twice,
or batches in any order, gives the same table.

``VersionedTable`` stores each committed state as its own parquet folder
plus a commit log, so a retried batch rewrites its own version from the
same predecessor and readers only ever see committed versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.session import path_exists


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple (nulls lowest)."""
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__best.{c}").alias(c) for c in [*order, *rest]]) \
        .select(*df.columns)


def merge_latest(current: DataFrame, updates: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The current table with each key replaced by its newest version, new keys inserted."""
    return latest_per_key(current.unionByName(updates.select(*current.columns)), key, order)


class VersionedTable:
    """A table whose committed states are parquet folders ``v=<n>`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _log(self) -> DataFrame | None:
        if not path_exists(self.spark, f"{self.root}/_commits"):
            return None
        return self.spark.read.schema("version long").json(f"{self.root}/_commits")

    def latest_version(self, before: int | None = None) -> int | None:
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None else row["v"]

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` (replacing a partial earlier attempt), then log it."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        self.spark.createDataFrame([(version,)], "version long").coalesce(1) \
            .write.mode("append").json(f"{self.root}/_commits")

    def merge(self, updates: DataFrame, key: str, order: Sequence[str], version: int) -> None:
        """Commit ``version`` = newest of (last version before it) and ``updates``."""
        prev = self.latest_version(before=version)
        current = self.read(prev)
        self.commit(merge_latest(current, updates, key, order), version)
