"""Cross-product matrices, correlation, PCA and univariate F scores.

The d x d cross-product matrix is the only thing that reaches the driver:
each task folds its rows into a partial matrix with NumPy (Arrow batches, no
per-row Python), Spark sums the partials by matrix cell, and the small
result is eigen-decomposed locally. Column means come from a first pass, so
the sums are of centred values and stay accurate for large magnitudes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_tabular.operators.stats import moments
from spark_tabular.session import wide_rows


def cross_products(df: DataFrame, cols: Sequence[str], center: Sequence[float] | None = None):
    """n and the matrix sum over rows of (x - center)(x - center)^T.

    Rows must be complete in ``cols``; ``center`` defaults to zeros (raw
    cross products).
    """
    cols = list(cols)
    d = len(cols)
    c0 = np.zeros(d) if center is None else np.asarray(center, dtype=float)

    def partial(batches):
        import pyarrow as pa

        g = np.zeros((d, d))
        n = 0
        for b in batches:
            if b.num_rows == 0:
                continue
            x = np.column_stack([b.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(d)]) - c0
            g += x.T @ x
            n += b.num_rows
        iu, ju = np.triu_indices(d)
        yield pa.RecordBatch.from_pydict({
            "i": pa.array(np.append(iu, -1), pa.int32()),
            "j": pa.array(np.append(ju, -1), pa.int32()),
            "v": pa.array(np.append(g[iu, ju], float(n)), pa.float64()),
        })

    sel = df.select(*[F.col(c).cast("double").alias(f"x{k}") for k, c in enumerate(cols)])
    sums = sel.mapInArrow(partial, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    g = np.zeros((d, d))
    n = 0
    with wide_rows(df.sparkSession):
        cells = sums.collect()
    for r in cells:
        if r["i"] < 0:
            n = int(round(r["v"]))
        else:
            g[r["i"], r["j"]] = g[r["j"], r["i"]] = r["v"]
    return n, g


def covariance(df: DataFrame, cols: Sequence[str], ddof: int = 0):
    """(n, means, covariance matrix) over complete rows; two passes."""
    cols = list(cols)
    m = moments(df, cols)
    means = np.array([m[c]["mean"] if m[c]["mean"] is not None else 0.0 for c in cols])
    n, g = cross_products(df, cols, means)
    denom = n - ddof
    cov = g / denom if denom > 0 else np.full_like(g, np.nan)
    # Rounding in the mean would leave a constant column a tiny deviation.
    constant = np.array([m[c]["min"] is not None and m[c]["min"] == m[c]["max"] for c in cols])
    cov[constant, :] = cov[:, constant] = 0.0
    return n, means, cov


def correlation_from_cov(cov: np.ndarray) -> np.ndarray:
    """Pearson correlations; a constant column correlates 0 with all, itself too."""
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    ok = sd > 0
    corr = np.zeros_like(cov)
    corr[np.ix_(ok, ok)] = cov[np.ix_(ok, ok)] / np.outer(sd[ok], sd[ok])
    idx = np.where(ok)[0]
    corr[idx, idx] = 1.0
    return np.clip(corr, -1.0, 1.0)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_a, col_b, corr) for every ordered pair, diagonal included."""
    _, _, cov = covariance(df, cols)
    corr = correlation_from_cov(cov)
    rows = [(a, b, float(corr[i, j])) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def fix_signs(vectors: np.ndarray, tol: float = 1e-12) -> np.ndarray:
    """Make each column's largest-magnitude entry positive (ties: first entry)."""
    out = vectors.copy()
    for k in range(out.shape[1]):
        a = np.abs(out[:, k])
        first = int(np.argmax(a >= a.max() - tol))
        if out[first, k] < 0:
            out[:, k] = -out[:, k]
    return out


@dataclass
class PCAModel:
    """Loadings of the k leading components, with the centring and scaling used."""

    columns: list[str]
    means: list[float]
    scales: list[float]
    eigenvalues: list[float]
    vectors: list[list[float]]  # d rows, k columns
    n: int = 0
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.eigenvalues)

    def transform(self, df: DataFrame, keep: Sequence[str] = (), prefix: str = "pc") -> DataFrame:
        """keep... + pc1..pck: the scaled rows times the loadings, a block of rows at a time.

        A row with a missing value in a column that has a share in the components
        gets null components.
        """
        scales, loadings = np.asarray(self.scales, dtype=float), np.asarray(self.vectors, dtype=float)
        used = (scales != 0) & (loadings != 0).any(axis=1)
        columns = [c for c, u in zip(self.columns, used) if u]
        weights = loadings[used] / scales[used][:, None]
        means = np.asarray(self.means, dtype=float)[used]
        kept, names = len(keep), [f"{prefix}{j + 1}" for j in range(self.k)]

        def project(batches):
            import pyarrow as pa

            for b in batches:
                x = np.empty((b.num_rows, len(columns)))
                for i in range(len(columns)):
                    x[:, i] = b.column(kept + i).to_numpy(zero_copy_only=False)
                pcs = (x - means) @ weights
                missing = np.isnan(x).any(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*b.columns[:kept], *(pa.array(pcs[:, j], mask=missing) for j in range(len(names)))], names=[*b.schema.names[:kept], *names])

        rows = df.select(*keep, *[F.col(c).cast("double").alias(f"__x{i}") for i, c in enumerate(columns)])
        schema = T.StructType([*rows.schema.fields[:kept], *(T.StructField(n, T.DoubleType()) for n in names)])
        return rows.mapInArrow(project, schema)

    def loadings(self, spark) -> DataFrame:
        v = np.asarray(self.vectors)
        rows = [(j + 1, float(self.eigenvalues[j]), c, float(v[i, j]))
                for j in range(self.k) for i, c in enumerate(self.columns)]
        return spark.createDataFrame(rows, "component int, eigenvalue double, column string, loading double")

    def to_dict(self) -> dict:
        return {"columns": self.columns, "means": self.means, "scales": self.scales,
                "eigenvalues": self.eigenvalues, "vectors": self.vectors, "n": self.n}


def pca_from_cov(cols, n, means, cov_samp, k: int, scale: bool) -> PCAModel:
    d = len(cols)
    if scale:
        sd = np.sqrt(np.clip(np.diag(cov_samp), 0, None))
        ok = sd > 0
        mat = np.zeros_like(cov_samp)
        mat[np.ix_(ok, ok)] = cov_samp[np.ix_(ok, ok)] / np.outer(sd[ok], sd[ok])
        scales = np.where(ok, sd, 0.0)
    else:
        mat = cov_samp
        scales = np.ones(d)
    vals, vecs = np.linalg.eigh((mat + mat.T) / 2)
    order = np.argsort(-vals, kind="stable")[: min(k, d)]
    vals, vecs = vals[order], fix_signs(vecs[:, order])
    return PCAModel(list(cols), [float(x) for x in means], [float(x) for x in scales],
                    [float(x) for x in vals], vecs.tolist(), n)


def fit_pca(df: DataFrame, cols: Sequence[str], k: int, scale: bool = True) -> PCAModel:
    """Principal components of complete rows.

    ``scale=True`` standardizes with the sample deviation (the components
    are eigenvectors of the correlation matrix; a constant column becomes
    0); ``scale=False`` only centres (eigenvectors of the sample covariance).
    """
    n, means, cov = covariance(df, cols, ddof=1)
    return pca_from_cov(list(cols), n, means, cov, k, scale)


def f_from_r(r: float | None, n: int) -> float | None:
    if r is None or not np.isfinite(r) or abs(r) >= 1.0 or n < 3:
        return None
    return float(r * r / (1.0 - r * r) * (n - 2))


def f_scores(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """(column, r, f_score) per column: univariate linear relation to the label."""
    cols = list(cols)
    n, _, cov = covariance(df, [*cols, label])
    vy = cov[-1, -1]
    rows = []
    for i, c in enumerate(cols):
        vx = cov[i, i]
        r = float(cov[i, -1] / np.sqrt(vx * vy)) if vx > 0 and vy > 0 else None
        rows.append((c, r, f_from_r(r, n)))
    return df.sparkSession.createDataFrame(rows, "column string, r double, f_score double")


def component_f_scores(model: PCAModel, cov_xy: np.ndarray, var_y: float, cov_xx: np.ndarray, n: int) -> list[float | None]:
    """F score of each component against the label, from covariances alone."""
    v = np.asarray(model.vectors)
    scales = np.asarray(model.scales)
    inv = np.where(scales > 0, 1.0 / np.where(scales > 0, scales, 1.0), 0.0)
    a = v * inv[:, None]  # pc = a^T (x - mean)
    cov_py = a.T @ cov_xy
    var_p = np.einsum("ij,ik,kj->j", a, cov_xx, a)
    out = []
    for j in range(model.k):
        r = cov_py[j] / np.sqrt(var_p[j] * var_y) if var_p[j] > 0 and var_y > 0 else None
        out.append(f_from_r(None if r is None else float(r), n))
    return out


def select_k_best(scores: Sequence[float | None], k: int) -> list[int]:
    """Indexes of the k highest scores, in original order; ties go to the later index."""
    ranked = sorted(range(len(scores)), key=lambda i: (-np.inf if scores[i] is None else scores[i], i), reverse=True)
    return sorted(ranked[:k])


def fit_pca_with_label(df: DataFrame, cols: Sequence[str], label: str, k: int, scale: bool = True):
    """PCA of ``cols`` plus each component's F score against ``label``; one covariance pass."""
    cols = list(cols)
    n, means, cov = covariance(df, [*cols, label], ddof=1)
    d = len(cols)
    model = pca_from_cov(cols, n, means[:d], cov[:d, :d], k, scale)
    scores = component_f_scores(model, cov[:d, d], cov[d, d], cov[:d, :d], n)
    return model, scores
