"""Token totals by source, language and tokenizer version, maintained from changes.

A batch of changes holds documents that were inserted, deleted or revised. Each
change becomes a signed count, so a batch needs only its own documents and
sums to a small table of deltas. Deltas are committed once per batch name:
writing a batch again, after a failure or by mistake, replaces nothing and adds
nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.packing import WordTokenizer

KEYS = ["source", "lang", "tokenizer"]
_SCHEMA = "source string, lang string, sign int, tokens long"


def _counts(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.load(path)
        for batch in batches:
            tokens = [len(tokenizer.encode(t.as_py() or "")) // 4 for t in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], pa.array(tokens, pa.int64())], names=["source", "lang", "sign", "tokens"])
    return run


class TokenRollup:
    """Running totals under ``folder``, one committed sub-folder per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def committed(self, batch: str) -> bool:
        """Whether the batch's deltas were written to their end."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/batch={batch}/_SUCCESS")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def apply(self, batch: str, changes: DataFrame, tokenizer: str, version: str) -> bool:
        """Add a batch of changes; false if it had been committed before.

        ``changes`` has source, lang, ``old_text`` and ``new_text``: an insert has
        no old text, a deletion no new one, a revision both, and a row with
        neither counts for nothing. An empty text is a document of no tokens.
        """
        if self.committed(batch):
            return False
        sides = F.explode(F.array(
            F.struct(F.lit(-1).alias("sign"), F.col("old_text").alias("text")), F.struct(F.lit(1).alias("sign"), F.col("new_text").alias("text"))))
        signed = changes.select(F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), sides.alias("side"))
        signed = signed.where("side.text is not null").select("source", "lang", "side.sign", "side.text")
        deltas = signed.mapInArrow(_counts(tokenizer), _SCHEMA).groupBy("source", "lang").agg(
            F.sum(F.col("sign").cast("long")).alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        # An unfinished earlier attempt has no success mark, and is overwritten.
        deltas.withColumn("tokenizer", F.lit(version)).write.mode("overwrite").parquet(f"{self.folder}/batch={batch}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version, without groups that are gone.

        Only batches that were written to their end count.
        """
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/batch=*/_SUCCESS")
        committed = [str(m.getPath().getParent()) for m in marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks) or []]
        schema = "source string, lang string, documents long, tokens long, tokenizer string"
        deltas = self.spark.read.schema(schema).parquet(*committed) if committed else self.spark.createDataFrame([], schema)
        return deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")


def roll_up(changes: dict[str, DataFrame], folder: str, tokenizer: str) -> DataFrame:
    """Commit named batches in order and return the totals. The tokenizer's file name is its version."""
    spark = next(iter(changes.values())).sparkSession
    rollup = TokenRollup(spark, folder)
    for name, batch in changes.items():
        rollup.apply(name, batch, tokenizer, os.path.basename(tokenizer))
    return rollup.totals()
