"""Mixing sources to target weights by Pareto order sampling.

A source that is to give r times its own size contributes floor(r) certain
copies of every document and, for the fraction left, a sample in which longer
documents are likelier: a document's chance of inclusion grows with the square
root of its size. Documents are ranked by their random odds divided by their
inclusion odds and taken in that order until the source's target is met to the
word, so the last one counts only in part. Ranks are cut into buckets, whose
totals find each source's last one; only documents of that bucket are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.llm.tables import read_corpus, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BUCKET_DOCS = 2_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share the total size over the sources by weight.

    ``sources`` has one row per source: ``source`` and ``source_size``. Weights
    repeat over the sources in code-point order, null last. A target stops at
    ``most`` times its source's size; the excess is shared again by weight until
    none is above. Sources fill up in the order of size per weight, so a running
    sum over them (one row per source) finds those that stop.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    filled = ranked.withColumns({
        "total": F.sum("source_size").over(everything).cast("double"),
        "limits_before": F.sum("limit").over(order) - F.col("limit"),
        "weights_left": F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight"),
    })
    level = (F.col("total") - F.col("limits_before")) / F.col("weights_left")
    stops = F.col("limit") <= level * F.col("weight")
    # The level at the first source that does not stop holds for all that follow.
    settled = filled.withColumn("level", F.min(F.when(~stops, F.struct(F.col("limit") / F.col("weight"), level.alias("level")))).over(everything)["level"])
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return settled.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Reads doc_id, source and text; other columns are ignored. Returns doc_id,
    size, source, source_size, target and taken. Sources meet their target,
    rounded to a word. Equal input gives equal output under any partitioning,
    up to which of several equal rows is taken. Null and empty texts have size 0
    and give nothing.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    # Whole numbers add up alike in any order.
    pull = F.round(F.sqrt("size") * 1000).cast("long")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs"), F.sum((F.col("size") * pull).cast("decimal(20,0)")).cast("double").alias("pulled"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("docs") / BUCKET_DOCS))
    targets = stored(
        source_targets(sources, weights, most).join(sources.select(F.col("source").alias("s"), "pulled", buckets.alias("buckets")), F.col("source").eqNullSafe(F.col("s"))).drop("s"),
        "targets",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    random = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = sized.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("s").withColumns({
        "copies": F.floor(rate), "share": rate - F.floor(rate), "random": random,
    })
    # Chances by which the sample's expected size is the part of the target that whole copies leave.
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.when(F.col("pulled") > 0, F.col("share") * F.col("source_size") * pull / F.col("pulled")).otherwise(0.0)))
    odds = (F.col("random") / (1 - F.col("random"))) / (chance / (1 - chance))
    # Most samples end near a rank of 1, which lies where these buckets are narrow.
    ranked = drawn.withColumn("rank", odds).withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * F.col("buckets")))

    totals = ranked.groupBy("source", "bucket").agg(
        F.sum("size").alias("in_bucket"), F.first(F.round("target") - F.col("copies") * F.col("source_size")).cast("long").alias("wanted"))
    running = Window.partitionBy("source").orderBy("bucket")
    open_ = totals.withColumn("room", F.col("wanted") - (F.sum("in_bucket").over(running) - F.col("in_bucket"))).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), "room", "in_bucket")
    placed = ranked.join(open_, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).drop("s", "b")

    columns = ["doc_id", "size", "source", "source_size", "target"]
    certain = F.col("copies") * F.col("size")
    cut = (F.col("room") > 0) & (F.col("room") < F.col("in_bucket"))
    settled = placed.where(~cut).select(*columns, (certain + F.when(F.col("room") > 0, F.col("size")).otherwise(0)).alias("taken"))
    order = Window.partitionBy("source", "bucket").orderBy("rank", "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    last = placed.where(cut).withColumn("before", before).select(
        *columns, (certain + F.greatest(F.lit(0), F.least(F.col("size"), F.col("room") - F.col("before")))).alias("taken"))
    return settled.union(last)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the input's columns.

    A part that is less than the whole document is its first words, joined by
    single spaces. Reads doc_id as unique.
    """
    taken = mix_sources(docs, weights, most).where("taken > 0").select(F.col("doc_id").alias("_doc"), "size", "taken")
    part = F.col("taken") % F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})"), 1), 1, F.greatest(part, F.lit(1)).cast("int")), " ")
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size"))))
    repeated = docs.join(taken.withColumnRenamed("size", "_size"), F.col("doc_id") == F.col("_doc")).withColumnRenamed("_size", "size")
    numbered = repeated.select(*[F.col(c) for c in docs.columns], "taken", "size", copies.alias("_copy"))
    text = F.when(F.col("_copy") * F.col("size") <= F.col("taken"), F.col("text")).otherwise(first_words)
    return numbered.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to weights 5, 2 and 1 in turn."""
    return mix_sources(read_corpus(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
