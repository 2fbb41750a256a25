"""Reading embedding tables in blocks of whole, finite vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_shape(vectors: DataFrame, column: str) -> tuple[int, int]:
    """Number of vectors of the commonest length (of equally common ones the longest), and that length; (0, 0) without any."""
    size = F.size(column)
    found = vectors.where(size > 0).groupBy(size.alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return (found["count"], found["width"]) if found else (0, 0)


def finite_blocks(batches: Iterator[pa.RecordBatch], width: int, most: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The other columns and the vectors, as doubles, of up to ``most`` rows at a time.

    The vector is the last column. Rows whose vector is null, has another length
    than ``width`` or holds a null or non-finite entry are left out.
    """
    held: list[tuple[pa.RecordBatch, np.ndarray]] = []
    size = 0

    def joined() -> tuple[pa.Table, np.ndarray]:
        return pa.Table.from_batches([b for b, _ in held]).combine_chunks(), np.concatenate([x for _, x in held])

    for batch in batches:
        batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(batch.num_columns - 1)), width), False))
        entries = batch.column(batch.num_columns - 1).flatten().cast(pa.float64())
        x = entries.to_numpy(zero_copy_only=False).reshape(-1, width)  # nulls become NaN
        finite = np.isfinite(x).all(1)
        batch, x = batch.select(range(batch.num_columns - 1)).filter(pa.array(finite)), x[finite]
        while len(x):
            taken = min(most - size, len(x))
            held.append((batch.slice(0, taken), x[:taken]))
            batch, x, size = batch.slice(taken), x[taken:], size + taken
            if size == most:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def lists(values: np.ndarray | pa.Array, size: int) -> pa.Array:
    """Consecutive values as lists of ``size``."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(pa.array(range(0, len(values) + 1, size), pa.int32()), values)
