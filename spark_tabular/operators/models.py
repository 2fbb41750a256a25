"""Linear and logistic models trained as Spark jobs.

* Linear descent and least squares need only the (d+1) x (d+1) cross-product
  matrix of [x, 1] and its products with y: one pass over the data, then the
  fixed-step iteration (or the normal equations) runs on that small matrix
  and gives the same iterate as the row-wise form.
* Logistic descent has no such summary: every step needs the gradient over all
  rows. The design matrix is packed into NumPy blocks, spread evenly, persisted
  and checkpointed to the shared checkpoint folder (so a lost executor re-reads
  blocks instead of replaying the preparation). One pass gives the gradients of
  many steps: it takes them at a predicted course of the weights, which is
  corrected until it is the descent's own. So the number of passes hardly grows
  with that of steps. Several models (one per cross-validation fold) share each
  pass.
* The converged comparison models (L2-penalised and plain maximum
  likelihood) use Newton steps with a line search over the same blocks.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tabular.functions.columns import linear_score, logistic_probability
from spark_tabular.operators.linalg import cross_products
from spark_tabular.session import checkpoint_root, default_parallelism, wide_rows

# The per-block functions below run on executors; ship them by value so
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class LinearModel:
    """Weights by feature name plus an intercept."""

    features: list[str]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """w . x + b as a column expression (null if an input is null)."""
        return linear_score(dict(zip(self.features, self.weights)), self.intercept)

    def probability(self) -> Column:
        return logistic_probability(self.score())

    def terms(self) -> list[tuple[str, float]]:
        return [*zip(self.features, self.weights), ("intercept", self.intercept)]

    def to_dict(self) -> dict:
        return {"features": self.features, "weights": self.weights, "intercept": self.intercept}

    @staticmethod
    def from_dict(d: dict) -> LinearModel:
        return LinearModel(list(d["features"]), [float(w) for w in d["weights"]], float(d["intercept"]))


# ---------------------------------------------------------------- linear models


def _summary(df: DataFrame, features: list[str], label: str):
    """n, G = sum [x,1][x,1]^T, c = sum [x,1] y and sum y^2 over complete rows: one pass."""
    withone = df.select(*[F.col(c).cast("double").alias(c) for c in features],
                        F.lit(1.0).alias("__one"), F.col(label).cast("double").alias("__y"))
    n, m = cross_products(withone, [*features, "__one", "__y"])
    d = len(features) + 1
    return n, (m[:d, :d], m[:d, d], m[d, d])


def linear_gd_from_summary(n: int, gram: np.ndarray, xty: np.ndarray, rate: float, steps: int) -> np.ndarray:
    """Fixed-step full-batch descent on squared error, from zero.

    e = X1 theta - y, theta -= rate * X1^T e / n, which is
    theta -= rate * (G theta - c) / n: identical iterates, no data pass.
    """
    theta = np.zeros(gram.shape[0])
    for _ in range(steps):
        theta = theta - rate * (gram @ theta - xty) / n
    return theta


def max_stable_rate(n: int, gram: np.ndarray) -> float:
    """Descent diverges when rate x the largest eigenvalue of G/n exceeds 2."""
    top = float(np.max(np.linalg.eigvalsh(gram / n)))
    return math.inf if top <= 0 else 2.0 / top


class LinearGD:
    """Linear regression by fixed-step gradient descent (the iterate after T steps)."""

    def __init__(self, rate: float = 0.01, steps: int = 3000, check_stability: bool = True):
        self.rate, self.steps, self.check_stability = rate, steps, check_stability

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
        features = list(features)
        n, (g, c, _) = _summary(df, features, label)
        if n == 0:
            raise ValueError("no training rows")
        if self.check_stability:
            limit = max_stable_rate(n, g)
            if self.rate > limit:
                raise ArithmeticError(f"descent diverges at rate {self.rate}; largest stable rate {limit:.6g}")
        theta = linear_gd_from_summary(n, g, c, self.rate, self.steps)
        return LinearModel(features, [float(x) for x in theta[:-1]], float(theta[-1]))


class LeastSquares:
    """Ordinary least squares with an intercept, from the normal equations."""

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
        features = list(features)
        n, (g, c, _) = _summary(df, features, label)
        if n == 0:
            raise ValueError("no training rows")
        if np.linalg.matrix_rank(g) < g.shape[0]:
            raise np.linalg.LinAlgError("features are collinear; least squares has no unique solution")
        theta = np.linalg.solve(g, c)
        return LinearModel(features, [float(x) for x in theta[:-1]], float(theta[-1]))


# ------------------------------------------------------------- blocks and logistic


class DesignBlocks:
    """The rows of (features, label, group) as persisted NumPy blocks.

    Rows are packed into blocks in the tasks that read them, and the blocks are
    dealt out evenly, as a table may lie in few files. A small design becomes a
    single block. Columns must be complete; ``group`` (an integer column such as
    a fold number) is optional.
    """

    def __init__(self, df: DataFrame, features: Sequence[str], label: str, group: str | None = None,
                 block_bytes: int = 1 << 20, checkpoint: bool = True):
        self.features = list(features)
        self.d = len(self.features)
        spark = df.sparkSession
        sel = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(self.features)],
                        F.col(label).cast("double").alias("y"),
                        (F.col(group).cast("double") if group else F.lit(0.0)).alias("g"))
        cols = self.d + 2
        most = max(1, block_bytes // (8 * cols))

        def pack(batches):
            import pyarrow as pa

            def packed(rows):
                buf = io.BytesIO()
                np.save(buf, np.concatenate(rows), allow_pickle=False)
                return pa.RecordBatch.from_pydict({"blk": [buf.getvalue()]}, schema=pa.schema([("blk", pa.binary())]))

            held, size = [], 0
            for b in (b.slice(i, most) for b in batches for i in range(0, b.num_rows, most)):
                if size and size + b.num_rows > most:
                    yield packed(held)
                    held, size = [], 0
                held.append(np.column_stack([b.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(cols)]))
                size += b.num_rows
            if held:
                yield packed(held)

        def stacked(blocks):
            """Neighbouring small blocks of a task as one."""
            held, size = [], 0
            for m in blocks:
                if size and size + len(m) > most:
                    yield np.concatenate(held)
                    held, size = [], 0
                held.append(m)
                size += len(m)
            if held:
                yield np.concatenate(held)

        with wide_rows(spark):
            packed = sel.mapInArrow(pack, "blk binary").rdd.map(lambda row: np.load(io.BytesIO(row.blk), allow_pickle=False))
            packed.persist(StorageLevel.MEMORY_AND_DISK)
            self.n = packed.map(len).sum()
        if self.n == 0:
            packed.unpersist()
            raise ValueError("no training rows")
        tasks = min(math.ceil(self.n / most), 4 * default_parallelism(spark))
        if tasks == 1:
            spread = packed.coalesce(1)
        else:
            spread = packed.zipWithIndex().map(lambda block: (block[1], block[0])).partitionBy(tasks).values()
        blocks = spread.mapPartitions(stacked)
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if checkpoint:
            checkpoint_root(spark)
            blocks.checkpoint()
        self.count = blocks.count()
        packed.unpersist()
        self.blocks = blocks

    def reduce(self, fn):
        """Sum of ``fn(block)`` over all blocks (NumPy arrays), tree-combined."""
        return self.blocks.map(fn).treeReduce(np.add, depth=2)

    def release(self) -> None:
        self.blocks.unpersist()


def _course_terms(m: np.ndarray, points: np.ndarray, curved: bool, d: int, masked: bool, bound: float) -> np.ndarray:
    """Per model: the rows, the summed log losses' gradient at each of its points and, if ``curved``, the Hessian there."""
    x, y, g = np.column_stack([m[:, :d], np.ones(len(m))]), m[:, d], m[:, d + 1]
    longest = np.sqrt(np.max(np.einsum("ij,ij->i", x, x)))
    found = []
    for k, weights in enumerate(points):
        keep = (g != k).astype(float) if masked else np.ones(len(m))
        kept = x * keep[:, None]
        within = longest * np.sqrt(np.max(np.einsum("ij,ij->i", weights, weights))) <= bound
        gradients, hessians = np.tile(-(y @ kept), (len(weights), 1)), np.zeros((len(weights) if curved else 0, d + 1, d + 1))
        few = max(64, (1 << 18) // len(weights))  # rows whose probabilities stay in the processor's cache
        for i in range(0, len(m), few):
            part, counted = x[i: i + few], kept[i: i + few]
            p = part @ -weights.T
            if not within:
                np.clip(p, -bound, bound, out=p)
            np.exp(p, out=p)
            p += 1.0
            np.reciprocal(p, out=p)
            for hessian, q in zip(hessians, p.T):
                hessian += (part * (q * (1.0 - q))[:, None]).T @ counted
            gradients += p.T @ counted
        found += [[keep.sum()], gradients.ravel(), hessians.ravel()]
    return np.concatenate(found)


def _every_step(at: np.ndarray, length: int) -> np.ndarray:
    """Weights that make values at the steps ``at`` into values at all steps.

    Each value lies on a polynomial through its six nearest, in the logarithm of the step.
    """
    steps, few = np.arange(length), min(6, len(at))
    x, nodes = np.log1p(steps), np.log1p(at)
    near = np.clip(np.searchsorted(at, steps, side="right") - few // 2, 0, len(at) - few)[:, None] + np.arange(few)
    weights = np.zeros((length, len(at)))
    for j in range(few):
        others = nodes[np.delete(near, j, axis=1)]
        weights[steps, near[:, j]] = np.prod((x[:, None] - others) / (nodes[near[:, j]][:, None] - others), axis=1)
    return weights


class LogisticGD:
    """Logistic regression by fixed-step full-batch gradient descent.

    Weights and bias start at 0; each step uses the same residuals for both:
    e = sigma(clip(Xw + b)) - y, w -= rate X^T e / n, b -= rate mean(e). No
    penalty and no stopping test: the result is the iterate after T steps.

    The iterates are found many at a time. A course of weights is predicted from
    gradient and Hessian at its start. Each pass then measures how far every step
    of the course is from a descent step over all rows, and Hessians at a few
    places tell how to correct all steps at once. The course is taken when a
    correction leaves no step more than ``tol`` off. Where it doesn't settle, as
    with a rate too large for the data, a shorter one is tried, down to one step.
    """

    def __init__(self, rate: float = 0.1, steps: int = 1000, bound: float = 500.0, tol: float = 1e-11):
        self.rate, self.steps, self.bound, self.tol = rate, steps, bound, tol

    def fit_blocks(self, blocks: DesignBlocks, models: int = 1, masked: bool = False) -> list[LinearModel]:
        """``models`` fits at once; with ``masked``, model k skips rows of group k."""
        d = blocks.d
        # A pass returns all points of the course, and some Hessians; very wide designs go step by step.
        most = max(1, (1 << 19) // (models * (d + 1))) if models * (d + 1) ** 2 <= 1 << 20 else 1
        weights, left, length = np.zeros((models, d + 1)), self.steps, most
        while left and not np.isnan(weights).any():  # a missing value never leaves the weights again
            length = min(length, left, most)
            reached = self._course(blocks, weights, length, masked)
            if reached is None:
                length = most = length // 8 if length >= 64 else 1
            else:
                weights, left, length = reached, left - length, 2 * length
        return [LinearModel(blocks.features, [float(x) for x in w[:d]], float(w[d])) for w in weights]

    def _terms(self, blocks: DesignBlocks, points: np.ndarray, curved: bool, masked: bool):
        """Mean gradients and Hessians at each model's points."""
        d, bound = blocks.d, self.bound
        models, n, size = points.shape
        sums = blocks.reduce(lambda m: _course_terms(m, points, curved, d, masked, bound)).reshape(models, -1)
        means = sums[:, 1:] / np.maximum(sums[:, :1], 1.0)
        return means[:, : n * size].reshape(points.shape), means[:, n * size:].reshape(models, -1, size, size)

    def _course(self, blocks: DesignBlocks, start: np.ndarray, length: int, masked: bool) -> np.ndarray | None:
        """The weights ``length`` steps after ``start``; None if the course doesn't settle."""
        steps = np.arange(length)
        # Weights change less and less, so places and the shares between them go by the logarithm of the step.
        places = np.unique(np.geomspace(1, length, 24).round().astype(int)) - 1
        # Gradients at these tell those of all steps closely, so that few passes need to take them all.
        close = np.unique(np.append(steps[:32], np.geomspace(min(32, length), length, 128).round().astype(int) - 1))
        course = np.repeat(start[:, None], length + 1, axis=1)
        before = math.inf
        for at in (steps[:1], places, places, places, close, close, *[steps] * 8):
            complete = len(at) == length
            curved = length > 1 and at is not steps and at is not close
            gradients, found = self._terms(blocks, course[:, at], curved, masked)
            if length == 1:
                return start - self.rate * gradients[:, 0]
            if curved:
                hessians, known = found, at
            off = gradients - (course[:, at] - course[:, at + 1]) / self.rate
            if not complete:
                off = _every_step(at, length) @ off
            correction = self._correction(off, hessians, np.interp(np.log1p(steps), np.log1p(known), np.arange(len(known))))
            course += correction
            change = np.abs(correction).max() / max(1.0, np.abs(course).max())
            if not np.isfinite(change) or (complete and change > self.tol and change > before / 2):
                return None
            if complete:
                # The next correction would be smaller by the same factor again.
                if change * min(1.0, change / before if before < math.inf else 1.0) <= self.tol:
                    return course[:, -1]
                before = change
        return None

    def _correction(self, off: np.ndarray, hessians: np.ndarray, place: np.ndarray) -> np.ndarray:
        """What to add to each point so that all steps agree with their gradients, to first order."""
        models, length, size = off.shape
        out = np.zeros((models, length + 1, size))
        low = place.astype(int)
        high, share = np.minimum(low + 1, hessians.shape[1] - 1), place - low
        with np.errstate(over="ignore", invalid="ignore"):
            for s in range(length):
                hessian = (1.0 - share[s]) * hessians[:, low[s]] + share[s] * hessians[:, high[s]]
                out[:, s + 1] = out[:, s] - self.rate * (off[:, s] + (hessian @ out[:, s, :, None])[..., 0])
        return out

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
        blocks = DesignBlocks(df, features, label)
        try:
            return self.fit_blocks(blocks)[0]
        finally:
            blocks.release()


def _newton_terms(m: np.ndarray, theta: np.ndarray, d: int):
    """Gradient, Hessian and value of the summed log losses, and the rows not on their class's side."""
    x = np.column_stack([m[:, :d], np.ones(len(m))])
    y = m[:, d]
    z = x @ theta
    p = np.exp(-np.logaddexp(0.0, -z))
    grad = x.T @ (p - y)
    h = (x * (p * (1 - p))[:, None]).T @ x
    loss = np.sum(np.logaddexp(0.0, np.where(y == 1, -z, z)))
    unsettled = np.sum(np.where(y == 1, z, -z) <= 0)
    return np.concatenate([grad, h.ravel(), [loss, unsettled]])


class LogisticNewton:
    """Converged logistic regression: sum of log losses + ||w||^2 / (2C).

    Newton steps, each halved until it lowers the objective enough, so that the
    fit can't overshoot. Every trial is one pass, which also gives the next
    step's gradient and Hessian. ``C=None`` means no penalty (maximum
    likelihood); then classes that a plane separates have no optimum, and
    collinear features no unique one: both raise an error that says which. The
    intercept is never penalised.
    """

    def __init__(self, C: float | None = 1.0, max_iter: int = 100, tol: float = 1e-10):
        self.C, self.max_iter, self.tol = C, max_iter, tol

    def fit_blocks(self, blocks: DesignBlocks) -> LinearModel:
        d = blocks.d
        pen = np.zeros(d + 1)
        if self.C is not None:
            pen[:d] = 1.0 / self.C

        def terms(theta):
            s = blocks.reduce(lambda m: _newton_terms(m, theta, d))
            h = s[d + 1: d + 1 + (d + 1) ** 2].reshape(d + 1, d + 1) + np.diag(pen)
            return s[-2] + 0.5 * pen @ theta**2, s[: d + 1] + pen * theta, h, s[-1]

        theta = np.zeros(d + 1)
        value, grad, h, _ = terms(theta)
        if np.linalg.matrix_rank(h) <= d:
            raise ArithmeticError("features are collinear: the logistic fit has no unique optimum")
        for _ in range(self.max_iter):
            try:
                step = np.linalg.solve(h, grad)
            except np.linalg.LinAlgError:
                break
            if np.max(np.abs(step)) < self.tol * max(1.0, np.max(np.abs(theta))):
                theta = theta - step
                return LinearModel(blocks.features, [float(x) for x in theta[:d]], float(theta[d]))
            size = 1.0
            while True:
                tried = theta - size * step
                found = terms(tried)
                # Close to the optimum, the gain drowns in rounding: a full step is right there.
                if found[0] <= value - 1e-4 * size * (grad @ step) or grad @ step <= 1e-12 * max(1.0, abs(value)):
                    break
                size /= 2.0
                if size < 1e-12:
                    raise ArithmeticError("logistic fit did not converge: no step lowers the loss")
            theta, (value, grad, h, unsettled) = tried, found
            if self.C is None and unsettled == 0:
                raise ArithmeticError("the classes are separable, so no optimum exists")
        raise ArithmeticError(f"logistic fit did not converge in {self.max_iter} steps: the classes may be separable but for ties")

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
        blocks = DesignBlocks(df, features, label)
        try:
            return self.fit_blocks(blocks)
        finally:
            blocks.release()
