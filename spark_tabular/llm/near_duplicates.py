"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of a document's shingles gives two signature values, its
minimum and its maximum, so half the permutations serve a signature of given
length. Equal bands of values propose links, which are confirmed on the full
shingle sets. Copies of one shingle set are one class from the start. In a
band, documents are first compared with a few pivots. Only those that stay
outside the band's main component are compared with all others, in blocks of
bounded size that return one link per component met, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.components import connected_components
from spark_tabular.llm.tables import read_corpus, stored
from spark_tabular.llm.words import chunks, hash_runs, hash_words, mix

PERMUTATIONS = 72
BAND_VALUES = 6
PIVOTS = 3
BLOCK = 512


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word runs; a shorter text is one run."""
    words = hash_words(texts, lower=True)
    runs = hash_runs(words.hashes, width)
    out = []
    for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            out.append(mix(hash_runs(words.hashes[a:b], b - a) + np.uint64(b - a)) if b > a else runs[:0])
    return out


def min_max_bands(sets: list[np.ndarray], permutations: int, band: int) -> np.ndarray:
    """Band keys of non-empty sets: one row per set, one key per ``band`` signature values."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    draw = np.random.default_rng(20231)
    signature = np.empty((2 * permutations, len(sets)), np.uint32)
    for i in range(permutations):
        flip, factor = draw.integers(1 << 32, dtype=np.uint32), draw.integers(1 << 32, dtype=np.uint32) | np.uint32(1)
        permuted = (values ^ flip) * factor
        signature[2 * i] = np.minimum.reduceat(permuted, starts)
        signature[2 * i + 1] = np.maximum.reduceat(permuted, starts)
    keys = []
    for i in range(0, 2 * permutations - band + 1, band):
        key = np.full(len(sets), i + 1, np.uint64)
        for row in signature[i : i + band]:
            key = mix(key ^ (row + np.uint64(1 << 40)))
        keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def _sketches(width: int, permutations: int, band: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(x.as_py() for x in batch.column(1)):
                sets = shingle_sets(texts, width)
                held = [i for i, s in enumerate(sets) if len(s)]
                bands = dict(zip(held, min_max_bands([sets[i] for i in held], permutations, band), strict=True)) if held else {}
                digest = [(int(np.bitwise_xor.reduce(mix(s))), int(s.sum(dtype=np.uint64))) if len(s) else None for s in sets]
                yield pa.record_batch({
                    "doc_id": batch.column(0)[first : first + len(texts)],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([d and f"{len(s)}-{d[0]:x}-{d[1]:x}" for d, s in zip(digest, sets, strict=True)], pa.string()),
                    "bands": pa.array([bands.get(i) for i in range(len(texts))], pa.list_(pa.int64())),
                })
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(x.as_py() for x in batch.column(1)):
                yield pa.record_batch({
                    "node": batch.column(0)[first : first + len(texts)],
                    "shingles": pa.array([s.view(np.int64) for s in shingle_sets(texts, width)], pa.list_(pa.int64())),
                })
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    sizes = F.size("x") + F.size("y")
    # Sizes alone rule out most hopeless pairs before their sets are compared.
    alike = F.least(F.size("x"), F.size("y")) * 100 >= F.greatest(F.size("x"), F.size("y")) * percent
    return (
        pairs.join(left, "a").join(right, "b").where(alike)
        .withColumn("common", F.size(F.array_intersect("x", "y")))
        .where(F.col("common") * 100 >= (sizes - F.col("common")) * percent)
        .select("a", "b")
    )


def _compare_blocks(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        outer, inner = rows[rows.outer], rows[~rows.outer]
        links: list[tuple[int, int]] = []
        if len(outer) and len(inner):
            sizes = inner.shingles.map(len).to_numpy()
            known, at = np.unique(np.concatenate(inner.shingles.to_numpy()), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            nodes, parts, held = inner.node.to_numpy(), inner.part.to_numpy(), np.zeros(len(known), np.int32)
            for node, part, shingles in zip(outer.node, outer.part, outer.shingles, strict=True):
                spots = np.searchsorted(known, shingles)
                spots = spots[known[np.minimum(spots, len(known) - 1)] == shingles]
                held[spots] = 1
                common = np.add.reduceat(held[at], starts)
                held[spots] = 0
                alike = (common * 100 >= (len(shingles) + sizes - common) * percent) & (parts != part)
                # One link to each component found is enough to join them.
                links += [(node, other) for other in nodes[alike][np.unique(parts[alike], return_index=True)[1]]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _links_between_blocks(unsettled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of nodes outside their group's main component, found block against block."""
    outside = F.col("part") != F.col("main")
    blocks = unsettled.groupBy("main").agg(
        F.ceil(F.count_if(outside) / BLOCK).alias("outer_blocks"), F.ceil(F.count("*") / BLOCK).alias("inner_blocks")
    )
    placed = unsettled.join(blocks, "main")

    def block(count: str):
        return F.pmod(F.xxhash64("node"), F.col(count))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    outer = placed.where(outside).select("main", "node", "part", F.lit(True).alias("outer"), block("outer_blocks").alias("i"), every("inner_blocks").alias("j"))
    inner = placed.select("main", "node", "part", F.lit(False).alias("outer"), every("outer_blocks").alias("i"), block("inner_blocks").alias("j"))
    return outer.union(inner).join(sets, "node").groupBy("main", "i", "j").applyInPandas(_compare_blocks(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, permutations: int = PERMUTATIONS) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` / 100 alike (Jaccard).

    Reads ``doc_id`` (long, may repeat) and ``text`` and returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links, its own included) and kept (it is that document). Other
    columns are ignored. Texts that are null or have no words link with
    nothing. A repeated doc_id with different texts joins their groups; a null
    doc_id has a null component and is never kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(
        docs.mapInArrow(_sketches(width, permutations, BAND_VALUES), "doc_id long, n_shingles long, digest string, bands array<long>"),
        "sketches",
    )
    known = sketches.where("doc_id is not null and digest is not null")
    classes = stored(known.groupBy("digest").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands")), "classes")

    banded = classes.select("node", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("n"), *[
        F.min_by("node", F.xxhash64("node", F.lit(i))).alias(f"p{i}") for i in range(PIVOTS)
    ]).where("n > 1")
    members = stored(banded.join(crowded, "band"), "bands")
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(docs.join(stored(nodes, "nodes"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_sets(width), "node long, shingles array<long>"), "shingles")

    def pairs(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    tried = stored(
        members.select("node", F.explode(F.array([f"p{i}" for i in range(PIVOTS)])).alias("pivot"))
        .where("node <> pivot").select(*pairs("node", "pivot")).distinct(), "pivot-pairs",
    )
    links = stored(_confirmed(tried, sets, percent), "pivot-links")

    # What stays outside a band's main component is compared with all that share such a band.
    labels = connected_components(links)
    placed = members.select("band", "node").join(labels, "node", "left").select("band", "node", F.coalesce("component", "node").alias("part"))
    parts = placed.groupBy("band", "part").count()
    main = parts.groupBy("band").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    unsettled = stored(placed.join(main, "band").select("main", "node", "part").distinct(), "unsettled")
    links = links.union(stored(_links_between_blocks(unsettled, sets, percent), "block-links"))

    # A doc_id that repeats with different texts ties its classes together.
    ties = known.join(classes.select("digest", "node"), "digest").where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    repeated = known.groupBy("doc_id").agg(F.countDistinct("digest").alias("n")).where("n > 1")
    links = links.union(ties.join(repeated.select(F.col("doc_id").alias("a")), "a", "left_semi"))
    labels = connected_components(links).withColumnRenamed("node", "class")
    found = (
        sketches.join(classes.select("digest", F.col("node").alias("class")), "digest", "left")
        .join(labels, "class", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class", "doc_id")))
    )
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table, linked from a similarity of 0.85."""
    return near_duplicates(read_corpus(spark, folder, "documents"), percent=85)
