"""Categories of a text column as numbers, however many there are.

One-hot columns need every category's name in the query plan. A dictionary is a
table instead: it is built, stored and looked up by Spark, and no category
reaches the driver. So it also serves free text, and gives sparse vectors where
a model needs indicators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tabular.operators.lookup import with_values
from spark_tabular.session import run_folder


@dataclass
class CategoryDictionary:
    """``entries``: value, index (0, 1, ... in the order of the values) and n, the rows that have it."""

    entries: DataFrame
    size: int

    @staticmethod
    def fit(df: DataFrame, col: str) -> CategoryDictionary:
        """The distinct present values of a text column, exactly as written, in code-point order."""
        spark = df.sparkSession
        counted = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count("*").alias("n"))
        numbered = counted.sort("value").rdd.zipWithIndex().map(lambda r: (r[0]["value"], r[1], r[0]["n"]))
        path = run_folder(spark, "dictionary")
        spark.createDataFrame(numbered, "value string, index long, n long", verifySchema=False).write.parquet(path)
        entries = spark.read.parquet(path)
        return CategoryDictionary(entries, entries.count())

    def encode(self, df: DataFrame, col: str) -> DataFrame:
        """Add ``<col>_index`` and ``<col>_rows``, the value's number and how many fitted rows had it.

        Null and unknown values get null and 0. ``df`` is read more than once.
        """
        wanted = df.groupBy(F.col(col).alias("value")).agg(F.count("*").alias("rows"))
        known = wanted.join(self.entries, "value", "left").select(
            F.col("value").alias(col), F.col("index").alias(f"{col}_index"), F.coalesce("n", F.lit(0)).alias(f"{col}_rows"), "rows")
        return with_values(df, col, known, "rows")

    def indicators(self, df: DataFrame, col: str, output: str) -> DataFrame:
        """Add a sparse vector with a 1 at the value's index; null and unknown values give all zeros."""
        # Unknown values take the last place, which the encoder drops.
        coded = self.encode(df, col).withColumn("__index", F.coalesce(f"{col}_index", F.lit(self.size)).cast("double"))
        sizes = df.sparkSession.range(self.size, self.size + 1).select(F.col("id").cast("double").alias("__index"))
        encoder = OneHotEncoder(inputCols=["__index"], outputCols=[output], dropLast=True).fit(sizes)
        return encoder.transform(coded).drop("__index", f"{col}_index", f"{col}_rows")
