"""Headed CSV in and out, with the null tokens of common spreadsheet exports.

Spark's CSV reader knows one null token; exported listing files use many
('N/A', 'NULL', 'nan', ...). Reading therefore declares every column as text
(an explicit schema, never inference), turns the tokens into nulls, and casts
each column to its declared type with ``try_cast``. Writing keeps leading and
trailing blanks and quotes cells holding commas, quotes or line breaks, so a
round trip returns every cell unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing, the default null tokens of common CSV readers.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV part files under ``path``, replacing it."""
    (df.write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("quoteAll", "false").csv(path))


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multiline: bool = True,
) -> DataFrame:
    """Read headed CSV with the declared ``schema`` and the null tokens.

    ``multiline`` allows quoted line breaks inside cells; it stops Spark from
    splitting one file across tasks, so turn it off for files known to hold
    none.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    raw = (spark.read.options(**_CSV_OPTIONS)
           .option("multiLine", "true" if multiline else "false")
           .option("mode", "PERMISSIVE")
           .schema(text_schema).csv(path))
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    cols = []
    for field in schema:
        c = F.col(field.name)
        cleaned = F.when(F.array_contains(tokens, c), F.lit(None).cast("string")).otherwise(c)
        if isinstance(field.dataType, T.StringType):
            cols.append(cleaned.alias(field.name))
        else:
            cols.append(cleaned.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def write_predictions(df: DataFrame, path: str, key: str = "id", score: str = "expensive") -> None:
    """The submission file: header exactly '<key>,<score>', no index column."""
    write_table(df.select(F.col(key), F.col(score).cast("double").alias(score)), path)


def read_predictions(spark: SparkSession, path: str, key: str = "id", score: str = "expensive") -> DataFrame:
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField(score, T.DoubleType())])
    return read_table(spark, path, schema, multiline=False)
