"""The scrape feed as a Structured Streaming source, and its stream operators.

Files arriving in a feed folder are read incrementally (``maxFilesPerTrigger``
bounds each micro-batch). A scrape may be delivered days late and again at any
time, so de-duplication keeps every ``scrape_id`` it has seen, in a state store
on disk that grows by one key per scrape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed(spark: SparkSession, folder: str, schema: T.StructType, file_pattern: str | None = None,
              files_per_batch: int = 100) -> DataFrame:
    """A streaming DataFrame over the parquet files of ``folder``."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def drop_redeliveries(stream: DataFrame, key: str = "scrape_id") -> DataFrame:
    """Each key once, however late the original or a copy arrives."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return stream.dropDuplicates([key])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
