"""Compressing vectors to short codes by a codebook for each part of them.

Codebooks are refined by exact integer rounds of nearest entries and means.
Vectors are kept in chunks. Within a chunk, the points of each part lie in
Hilbert order, cut into flat blocks that know their bounding box and sums. In a
round, the distances between a block's box and the entries leave a shortlist of
entries that can be nearest to any of its points; a small integer kernel
decides among them. A block with one entry on its list counts by its sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_tabular.llm.tables import read_corpus, stored
from spark_tabular.llm.vectors import finite_blocks, lists, vector_shape
from spark_tabular.operators.lookup import with_values

SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
CHUNK, BLOCK = 16_384, 256


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Row numbers of integer points in the order of a Hilbert curve through their bounding box."""
    n, dims = points.shape
    dims = min(dims, 62)
    bits = min(8, 62 // dims)
    low = points.min(0)
    span = np.maximum(points.max(0) - low, 1)
    axes = [((points[:, i] - low[i]) * ((1 << bits) - 1) // span[i]).astype(np.int64) for i in range(dims)]
    # Turn coordinates into the transposed curve index: undo the rotations from the top bit down, then Gray-code.
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for i in range(dims):
            inverted = (axes[i] >> level) & 1 == 1
            swapped = np.where(inverted, 0, (axes[0] ^ axes[i]) & lower)
            axes[0] = np.where(inverted, axes[0] ^ lower, axes[0] ^ swapped)
            axes[i] = axes[i] ^ swapped if i else axes[0]
    for i in range(1, dims):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(n, np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros(n, np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ turned) >> level) & 1
    return np.argsort(index, kind="stable")


def _chunks(width: int, parts: int, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, x in finite_blocks(batches, width, CHUNK):
            n, starts = len(x), np.arange(0, len(x), block)
            points = np.floor(x * SCALE).astype(np.int64).reshape(n, parts, -1)
            order = np.stack([hilbert_order(points[:, p]) for p in range(parts)])
            sorted_points = np.stack([points[order[p], p] for p in range(parts)])
            facts = {name: f.reduceat(sorted_points, starts, axis=1) for name, f in (("low", np.minimum), ("high", np.maximum), ("sums", np.add))}
            yield pa.record_batch({
                "vec_id": lists(others.column(0).combine_chunks(), n), "label": lists(others.column(1).combine_chunks(), n),
                "places": lists(order.ravel().astype(np.int32), parts * n),
                **{name: lists(v.ravel(), v.size) for name, v in (("points", sorted_points), *facts.items())},
            })
    return run


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries can be the nearest one, ties included, of some point in each box."""
    below, above = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    return least <= most.min(1, keepdims=True)


def _read_chunk(batch: pa.RecordBatch, row: int, parts: int) -> dict[str, np.ndarray]:
    values = {name: batch.column(name)[row].values.to_numpy() for name in ("places", "points", "low", "high", "sums")}
    points = values["points"].reshape(parts, len(values["places"]) // parts, -1)
    return {"places": values["places"].reshape(parts, -1), "points": points,
            **{name: values[name].reshape(parts, -1, points.shape[2]) for name in ("low", "high", "sums")}}


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry (ties: the lower) and the squared distance."""
    distances = ((points[:, None] - entries) ** 2).sum(2)
    found = distances.argmin(1)
    return found, distances[np.arange(len(points)), found]


def _entry_sums(books: np.ndarray, size: int):
    """Count and sums of the points nearest to each entry."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _read_chunk(batch, row, parts)
                for p in range(parts):
                    for block, wanted in enumerate(shortlists(chunk["low"][p], chunk["high"][p], books[p])):
                        listed, points = np.flatnonzero(wanted), chunk["points"][p, block * size : (block + 1) * size]
                        if len(listed) == 1:
                            totals[p, listed[0]] += [len(points), *chunk["sums"][p, block]]
                            continue
                        found = listed[_nearest(points, books[p, listed])[0]]
                        np.add.at(totals[p], found, np.column_stack([np.ones(len(points), np.int64), points]))
        used = np.flatnonzero(totals[:, :, 0])
        yield pa.record_batch({"entry": pa.array(used, pa.int64()), "totals": lists(totals.reshape(parts * entries, -1)[used].ravel(), width + 1)})
    return run


def _codes(books: np.ndarray, size: int):
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _read_chunk(batch, row, parts)
                n = chunk["places"].shape[1]
                codes, errors = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
                for p in range(parts):
                    for block, wanted in enumerate(shortlists(chunk["low"][p], chunk["high"][p], books[p])):
                        at = slice(block * size, (block + 1) * size)
                        listed, places = np.flatnonzero(wanted), chunk["places"][p, at]
                        found, distances = _nearest(chunk["points"][p, at], books[p, listed])
                        codes[places, p] = listed[found]
                        errors[places] += distances
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id")[row].values, "label": batch.column("label")[row].values,
                    "code": pa.array([c.tobytes() for c in codes], pa.binary()), "error": pa.array(errors),
                })
    return run


def _first_entries(vectors: DataFrame, width: int, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, by part and entry."""
    finite = F.col("embedding").isNotNull() & (F.size("embedding") == width) & ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    first = vectors.where(finite).orderBy("vec_id", "embedding").limit(entries).select("embedding").collect()
    points = np.floor(np.array([r[0] for r in first], float) * SCALE).astype(np.int64)
    return np.ascontiguousarray(points.reshape(len(first), parts, -1).transpose(1, 0, 2))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, block: int = BLOCK) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks they refer to.

    Reads ``vec_id`` (long), ``embedding`` (array of numbers) and ``label`` (any
    type that can be grouped); other columns are ignored. Entries are taken as
    floor(256 x). A codebook starts with the parts of the ``entries`` smallest
    vec_ids (of equal ids the smaller vector first). Returns (codes, codebooks):
    codes has vec_id, label, code (binary, one byte a part) and error (squared
    distance to the coded vector); codebooks is an array by part, entry and
    place. Rows whose vector is null, holds a null or non-finite entry, or has
    another length than most are left out; repeated rows count each time.
    ``block`` is the number of points that share a shortlist; it changes no result.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte a part, so a codebook has at most 256 entries")
    kept = vectors.schema["label"].dataType
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    n, width = vector_shape(vectors, "embedding")
    result = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("label", kept), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if width % parts:
        raise ValueError(f"vectors of {width} entries can't be cut into {parts} equal parts")
    books = _first_entries(vectors, width, parts, entries) if n else np.zeros((parts, 0, 0), np.int64)
    if not books.size:
        return vectors.sparkSession.createDataFrame([], result), books
    listed = ", ".join(f"{name} array<bigint>" for name in ("points", "low", "high", "sums"))
    chunks = stored(vectors.mapInArrow(
        _chunks(width, parts, block), f"vec_id array<bigint>, label array<{kept.simpleString()}>, places array<int>, {listed}"), "vector-chunks")
    for _ in range(rounds):
        found = chunks.mapInArrow(_entry_sums(books, block), "entry long, totals array<bigint>").select("entry", F.posexplode("totals").alias("place", "total"))
        # One sum for each entry and place of the codebooks, however many vectors there are.
        totals = np.zeros((parts * books.shape[1], width // parts + 1), np.int64)
        for r in found.groupBy("entry", "place").agg(F.sum("total").alias("total")).collect():
            totals[r["entry"], r["place"]] = r["total"]
        totals = totals.reshape(parts, books.shape[1], -1)
        used = totals[:, :, 0] > 0
        books = books.copy()
        books[used] = totals[used][:, 1:] // totals[used][:, :1]
    return chunks.mapInArrow(_codes(books, block), result), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of the embeddings table, with the error of each label's vectors and a digest of the codebooks."""
    codes, books = compress_vectors(read_corpus(spark, folder, "embeddings"))
    codes = stored(codes, "codes")
    labels = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_values(codes, "label", labels, "n").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
