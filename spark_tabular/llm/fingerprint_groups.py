"""Near-duplicate groups of documents by 64-bit SimHash fingerprints.

Fingerprints are found in an inverted index of their bytes by position. Two
fingerprints that differ in at most r bits share at least 8 - r positional
bytes, so pairs are counted for shared bytes first and only those that reach
that minimum are compared bit by bit. A list for one byte would hold a 256th of
all fingerprints; so an entry stands for several positions at once, chosen such
that every pair within the radius meets in at least one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.components import connected_components
from spark_tabular.llm.tables import read_corpus, stored
from spark_tabular.operators.lookup import with_values

BITS, BYTES = 64, 8
RADIUS = 2
SEED = 42
# Longer lists of the index are split by two more bytes.
LONGEST_LIST = 512
# Shingles whose bits are counted at once, so that a very long text takes no more memory.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of a text's lower-cased word shingles, repeats included.

    A bit is set if over half of the shingles' hashes have it. A text with fewer
    words than ``width`` is one shingle; a text without words gives 0.
    """
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        ones += np.unpackbits(hashes[i : i + COUNTED_AT_ONCE].astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", width) for text in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(found, pa.int64())})
    return run


def _byte(fingerprint: str, position: int) -> Column:
    return F.shiftrightunsigned(fingerprint, 8 * position).bitwiseAND(F.lit(255))


def _entries(positions: list[tuple[int, ...]], known: Column | None = None) -> Column:
    """Index entries of a fingerprint: for each choice of positions, which ones and the bytes there.

    With ``known`` positions, only the choices that include them.
    """
    def mask(chosen: tuple[int, ...]) -> int:
        value = sum(255 << 8 * p for p in chosen)
        return value - (1 << BITS) if value >> (BITS - 1) else value

    masks = F.array(*[F.lit(mask(p)).cast("long") for p in positions])
    if known is not None:
        masks = F.filter(masks, lambda m: m.bitwiseAND(known) == known)
    return F.transform(masks, lambda m: F.struct(m.alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bytes")))


def near_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius`` (up to 2) bits.

    ``fingerprints`` has distinct longs in ``fingerprint``. Returns ``a`` < ``b``;
    a pair may come more than once. Entries of four positions are used first:
    six of them cover every choice of two differing bytes. Where such a list is
    longer than ``LONGEST_LIST``, its members are listed anew by six positions,
    of which at most 65,536 fingerprints can share one, whatever the table's size.
    """
    if not 0 <= radius <= 2:
        raise ValueError("the index finds fingerprints that differ in at most 2 bits")
    halves = [(0, 1), (2, 3), (4, 5), (6, 7)]
    four = [a + b for a, b in combinations(halves, 2)]
    six = list(combinations(range(BYTES), BYTES - 2))
    listed = fingerprints.select("fingerprint", F.explode(_entries(four)).alias("e")).select("fingerprint", "e.*")
    lengths = listed.groupBy("mask", "bytes").agg(F.count("*").alias("length")).where("length > 1")
    listed = stored(listed.join(lengths, ["mask", "bytes"]), "index")
    short = listed.where(F.col("length") <= LONGEST_LIST).select("fingerprint", "mask", "bytes")
    split = listed.where(F.col("length") > LONGEST_LIST).select("fingerprint", F.explode(_entries(six, F.col("mask"))).alias("e"))

    def pairs(lists: DataFrame) -> DataFrame:
        one, other = (lists.withColumnRenamed("fingerprint", name) for name in "ab")
        shared = reduce(lambda n, p: n + (_byte("a", p) == _byte("b", p)).cast("int"), range(BYTES), F.lit(0))
        differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        near = (F.col("a") < F.col("b")) & (shared >= BYTES - radius) & (differing <= radius)
        return one.join(other, ["mask", "bytes"]).where(near).select("a", "b")

    return pairs(short).union(pairs(split.select("fingerprint", "e.*").distinct()))


def fingerprint_groups(docs: DataFrame, width: int = 3, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked over steps of at most ``radius`` differing bits.

    Reads ``doc_id`` (long) and ``text`` and returns one row per input row:
    doc_id, fingerprint (16 hexadecimal digits), component_id (the smallest
    doc_id of all rows whose fingerprints can be reached) and kept (it is that
    document). Other columns are ignored. A text that is null or has no words
    has a fingerprint of zeros, which links like any other. Rows that repeat a
    doc_id are judged each by its own text; a null doc_id is never the smallest,
    so a group without any doc_id has a null component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    prints = stored(texts.mapInArrow(_fingerprints(width), "doc_id long, fingerprint long"), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("documents")), "classes")
    members = connected_components(near_fingerprints(classes.select("fingerprint"), radius))
    linked = stored(members.join(classes, members.node == classes.fingerprint).select("fingerprint", "component", "first_id"), "linked")
    firsts = stored(linked.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n")), "components")
    reached = with_values(linked.select("fingerprint", "component"), "component", firsts, "n").select("fingerprint", "component_id")
    labels = stored(classes.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), "documents"), "labels")
    return with_values(prints, "fingerprint", labels, "documents").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of the documents table."""
    return fingerprint_groups(read_corpus(spark, folder, "documents"))
