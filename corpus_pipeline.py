"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, and its result is
written before the next one reads it, so a run that loses executors repeats at
most part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.language import UNDETERMINED, fit_language_model, held_out, identify_languages
from spark_tabular.llm.mixing import mixed_documents
from spark_tabular.llm.near_duplicates import near_duplicates
from spark_tabular.llm.packing import pack_documents
from spark_tabular.llm.repeated_passages import remove_repeated_passages
from spark_tabular.llm.tables import read_corpus, stored


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Give rows that have no doc_id, or share one, a new id below all others, so that later stages judge them one by one."""
    shared = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_shared"))
    if shared.isEmpty():
        return docs
    lowest = docs.agg(F.least(F.min("doc_id"), F.lit(0))).first()[0] or 0
    marked = docs.join(shared.withColumn("_new", F.lit(True)), F.col("doc_id").eqNullSafe(F.col("_shared")), "left")
    own = F.when(F.col("_new"), F.lit(lowest - 1) - F.monotonically_increasing_id()).otherwise(F.col("doc_id"))
    # Written once, as a task that runs again may number its rows otherwise.
    return stored(marked.select(*[own.alias(c) if c == "doc_id" else F.col(c) for c in docs.columns]), "own-ids")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told; without any known language to learn from, all stay."""
    docs = with_own_ids(docs)
    model = fit_language_model(docs, ~held_out())
    if not model.languages:
        return docs
    return identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    found = remove_repeated_passages(docs).where("n_words > n_removed or n_words = 0")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents until their sources have their target weights."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document, as token ranges, in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", drop_repeated_passages),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
