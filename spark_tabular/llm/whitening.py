"""Whitening of embeddings: principal components scaled to unit variance, by distributed block matrices.

The centred rows are packed into blocks of an MLlib BlockMatrix. Its transpose
times itself is the scatter matrix, whose eigenvectors are found locally; a
second block product with the whitening matrix projects the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.tables import read_corpus, stored
from spark_tabular.llm.vectors import finite_blocks, lists, vector_shape

STEPS, SHIFT = 1024, 100_000
# The driver keeps one small record a block, so blocks grow with the table up to this size.
SMALLEST_BLOCK, BLOCKS, LARGEST_BLOCK_BYTES = 1_024, 50_000, 1 << 26
# Eigenvalues below this part of the largest one are rounding errors: there is no such component.
NEGLIGIBLE = 1e-12


@dataclass
class Whitening:
    """``rows``: vec_id, deviation and whitened, an array with an entry for each component."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def _packed(width: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, x in finite_blocks(batches, width, rows):
            steps = np.floor(x * STEPS).astype(np.int64) + SHIFT
            yield pa.record_batch({"vec_id": lists(others.column(0).combine_chunks(), len(x)), "x": lists(steps.ravel(), steps.size)})
    return run


def _centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """x - sums / n, taking whole numbers off first, so that only the fraction is rounded."""
    return x - sums // n - (sums % n) / n


def _deviations(x: np.ndarray, sums: np.ndarray, n: int) -> list[int]:
    """Exact sum of (n x - sums)**2 over the entries of each row."""
    near, rest = x - sums // n, sums % n  # n x - sums = n near - rest
    if np.abs(near).max() >= 1 << 28:
        near = near.astype(object)
    squares, products, rests = (near**2).sum(1), (near * rest).sum(1), sum(int(r) ** 2 for r in rest)
    return [n * n * int(a) - 2 * n * int(b) + rests for a, b in zip(squares, products, strict=True)]


def _block_product(left: BlockMatrix, right: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """left x right, with the sum over the inner dimension split into so many tasks, which PySpark's own method can't ask for."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _dense(x: np.ndarray, rows: int) -> DenseMatrix:
    """A block of ``rows`` rows; rows of zeros, the mean, fill it up and change no sum."""
    full = np.zeros((rows, x.shape[1]))
    full[: len(x)] = x
    return DenseMatrix(rows, x.shape[1], full.ravel("F"))


def whiten(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Centre, rotate and scale vectors so that their components are uncorrelated with variance 1.

    Reads ``vec_id`` (long) and ``embedding`` (array of numbers); other columns
    are ignored. An entry c is taken as x = floor(1024 c) + 100000. The fit uses
    every vector, repeated ones each time. Rows whose vector is null, holds a
    null or non-finite entry, or has another length than most are left out.
    ``deviation`` is the exact sum over the entries of (n x - S)**2, S being the
    entry's sum over all n vectors. There are fewer components than asked for
    where the vectors span fewer dimensions, none if all are equal; without any
    vector the result is None.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    about, width = vector_shape(vectors, "embedding")
    rows = min(max(SMALLEST_BLOCK, about // BLOCKS), max(1, LARGEST_BLOCK_BYTES // (8 * max(width, 1))))
    packed = stored(vectors.mapInArrow(_packed(width, rows), "vec_id array<bigint>, x array<bigint>"), "packed-vectors") if width else None
    if packed is None or packed.isEmpty():
        return None

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, width)
            total += [len(x), *x.sum(0)]
        yield pa.record_batch({"total": lists(total, width + 1)})

    found = packed.select("x").mapInArrow(sums_of, "total array<bigint>").select(F.posexplode("total").alias("place", "total"))
    n, *sums = [r["total"] for r in found.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]
    sums = np.array(sums, np.int64)

    numbered = packed.rdd.map(lambda r: (r["vec_id"], np.array(r["x"], np.int64).reshape(-1, width))).zipWithIndex()
    blocks = packed.count()

    def matrix(across: int) -> BlockMatrix:
        """The centred rows, with ``across`` blocks side by side."""
        placed = numbered.map(lambda b: ((b[1] // across, b[1] % across), _dense(_centred(b[0][1], sums, n), rows)))
        return BlockMatrix(placed, rows, width, math.ceil(blocks / across) * rows, across * width)

    column = matrix(1).persist(StorageLevel.MEMORY_AND_DISK)
    scatter = _block_product(column.transpose(), column, blocks).toLocalMatrix().toArray()
    column._java_matrix_wrapper._java_model.blocks().unpersist(False)
    values, directions = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    chosen = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > NEGLIGIBLE * max(values[-1], NEGLIGIBLE)]
    scaled = directions[:, chosen] / np.sqrt(values[chosen])

    facts = numbered.map(lambda b: (b[1], b[0][0], list(map(Decimal, _deviations(b[0][1], sums, n)))))
    facts = spark.createDataFrame(facts, "block long, vec_id array<long>, deviation array<decimal(38,0)>", verifySchema=False)
    if chosen:
        # Blocks in a square, each column with its own copy of the whitening matrix, spread over all tasks.
        side = math.ceil(math.sqrt(blocks))
        copies = spark.sparkContext.range(side).map(lambda j: ((j, j), DenseMatrix(width, len(chosen), scaled.ravel("F"))))
        projected = _block_product(matrix(side), BlockMatrix(copies, width, len(chosen), side * width, side * len(chosen))).blocks
        projected = projected.map(lambda b: (b[0][0] * side + b[0][1], b[1].toArray().tolist()))
        facts = facts.join(spark.createDataFrame(projected, "block long, whitened array<array<double>>", verifySchema=False), "block")
    else:
        facts = facts.withColumn("whitened", F.transform("vec_id", lambda _: F.array().cast("array<double>")))
    # The join leaves out nothing: only the rows that filled up a block end here.
    zipped = F.arrays_zip("vec_id", "deviation", F.slice("whitened", F.lit(1), F.size("vec_id")).alias("whitened"))
    result = stored(facts.select(F.explode(zipped).alias("row")).select("row.vec_id", "row.deviation", "row.whitened"), "whitened")

    pairs = [(i, j) for i in range(len(chosen)) for j in range(i, len(chosen))]
    covariances = result.agg(F.count("*"), *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs, strict=True)), default=0.0)
    return Whitening(result, n, [float(v) for v in values[chosen] / max(np.trace(scatter) / n, 5e-324)], float(error))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of the embeddings table, a row for each vector and component.

    ``deviation`` is null where it exceeds the range of a long.
    """
    found = whiten(read_corpus(spark, folder, "embeddings"))
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.element_at(F.array(*map(F.lit, found.explained)) if found.explained else F.array().cast("array<double>"), F.col("component"))
    return found.rows.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).withColumn(
        "component", F.col("place") + 1).select(
        "vec_id", "component", F.lit(found.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(found.identity_error).alias("identity_error"))
