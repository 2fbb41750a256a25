"""Session helpers: where jobs keep durable intermediate state.

Long iterative fits and streaming jobs write their state (model files, stream
checkpoints, versioned tables) under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. The folder is read from the running session; a
local session without one (a laptop or a test run) gets a private folder, but a
cluster must name one that all executors share.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(_CONF_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError(f"set {_CONF_KEY} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spark-tabular-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


_wide_lock = threading.Lock()
_wide_before: list[str | None] = []  # the setting before each pass that runs now, oldest first


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """For passes over many computed columns, also from several threads at once.

    Spark puts them all in one function. HotSpot interprets functions of over
    8000 bytes instead of compiling them; with this limit Spark splits them.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    with _wide_lock:
        _wide_before.append(_wide_before[0] if _wide_before else spark.conf.get(name, None))
        spark.conf.set(name, "8000")
    try:
        yield
    finally:
        with _wide_lock:
            before = _wide_before.pop()
            if not _wide_before:
                if before is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, before)


def settled(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once: written to a fresh run folder and read back, by column."""
    path = f"{run_folder(df.sparkSession, job)}/rows"
    with wide_rows(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` with its rows dealt out evenly over all cores.

    Spark reads a row group in one task, and a table of millions of rows may lie
    in one or two of them. For passes that do much with each row.
    """
    return df.repartition(2 * default_parallelism(df.sparkSession))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))
