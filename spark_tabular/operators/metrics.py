"""Evaluation metrics over scored tables.

Each metric is an aggregate over the evaluation rows; only counts and sums
reach the driver. Exact ROC areas, of all rows or of each group at once, come
from one distributed sort of the distinct scores (ties counted one half); the
approximate one uses a fixed histogram of bounded size and checks its own error
bound.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ln0(x: Column) -> Column:
    """Natural log with ln(0) taken as 0."""
    return F.when(x == 0, F.lit(0.0)).otherwise(F.ln(x))


def log_loss(df: DataFrame, label: str, p: str) -> DataFrame:
    """(n, log_loss): -mean(y ln p + (1 - y) ln(1 - p)), with ln 0 = 0."""
    y, q = F.col(label).cast("double"), F.col(p)
    term = y * _ln0(q) + (F.lit(1.0) - y) * _ln0(F.lit(1.0) - q)
    return df.agg(F.count(F.lit(1)).alias("n"), (-F.avg(term)).alias("log_loss"))


def mean_squared_error(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """(n, mse)."""
    diff = F.col(label).cast("double") - F.col(prediction)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(diff * diff).alias("mse"))


def confusion_counts(df: DataFrame, label: str, prediction: str) -> dict[str, int]:
    y, h = F.col(label), F.col(prediction)
    row = df.agg(
        F.count(F.when((y == 1) & (h == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (h == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (h == 0), 1)).alias("fn"),
        F.count(F.when((y == 0) & (h == 0), 1)).alias("tn"),
    ).first()
    return row.asDict()


def hard_auc(c: dict[str, int]) -> float | None:
    """ROC area of 0/1 predictions: (true-positive rate + true-negative rate) / 2."""
    pos, neg = c["tp"] + c["fn"], c["tn"] + c["fp"]
    if pos == 0 or neg == 0:
        return None
    return (c["tp"] / pos + c["tn"] / neg) / 2.0


def _ranked_parts(threshold: float):
    """Per task and group: counts, hard-prediction counts, and pairs ranked right within the task.

    Rows are distinct (group, score) with their label counts, sorted. A pair is
    a positive with a negative of a lower score; equal scores count one half.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[object, np.ndarray] = {}
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            score, pos, neg = (batch.column(i).to_numpy() for i in (1, 2, 3))
            codes = batch.column(0).dictionary_encode()
            for code, group in enumerate(codes.dictionary.to_pylist()):
                mine = codes.indices.to_numpy() == code
                s, p, n = score[mine], pos[mine], neg[mine]
                held = sums.setdefault(group, np.zeros(5))
                below = held[1] + np.cumsum(n) - n
                held += [p.sum(), n.sum(), p[s > threshold].sum(), n[s > threshold].sum(), (p * (below + n / 2.0)).sum()]
        if kind is not None:
            columns = np.array(list(sums.values())).T
            yield pa.record_batch([pa.array([i for i in sums], kind), pa.array([TaskContext.get().partitionId()] * len(sums), pa.int32()), *map(pa.array, columns)],
                                  names=["group", "part", "pos", "neg", "hard_pos", "hard_neg", "pairs"])
    return run


def grouped_auc(df: DataFrame, label: str, score: str, group: str, threshold: float = 0.5) -> list[dict]:
    """Per group value, in order: n, exact ROC area, and that of the predictions score > threshold.

    One scan and one sort serve all groups: equal scores of a group become one
    row, rows are sorted by (group, score) over all tasks, and each task ranks
    the pairs that it holds. The positives of a task also outrank all negatives
    of its group in earlier tasks, which follows from the tasks' counts. An area
    is None when its group lacks a class. Rows without a group, a 0/1 label or a
    score (null or NaN) count in no group.
    """
    y, s = F.col(label), F.col(score).cast("double")
    rows = df.select(F.col(group).alias("group"), s.alias("score"), y.alias("y")).where(
        F.col("group").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score") & F.col("y").isin(0, 1))
    ties = rows.groupBy("group", "score").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    ranked = ties.repartitionByRange("group", "score").sortWithinPartitions("group", "score")
    kind = ranked.schema["group"].dataType.simpleString()
    sums = "pos double, neg double, hard_pos double, hard_neg double, pairs double"
    found: dict[object, np.ndarray] = {}
    # There is one row for each task and each further group that it holds.
    for r in ranked.mapInArrow(_ranked_parts(threshold), f"group {kind}, part int, {sums}").orderBy("group", "part").collect():
        held = found.setdefault(r["group"], np.zeros(5))
        held += [r["pos"], r["neg"], r["hard_pos"], r["hard_neg"], r["pairs"] + r["pos"] * held[1]]
    out = []
    for value, (pos, neg, hard_pos, hard_neg, pairs) in found.items():
        hard = {"tp": int(hard_pos), "fn": int(pos - hard_pos), "fp": int(hard_neg), "tn": int(neg - hard_neg)}
        out.append({"group": value, "n": int(pos + neg), "auc": float(pairs / (pos * neg)) if pos and neg else None, "auc_hard": hard_auc(hard)})
    return out


def exact_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Exact ROC area with ties counted one half; None when one class is absent."""
    found = grouped_auc(df.select(label, score, F.lit(0).alias("all_rows")), label, score, "all_rows")
    return found[0]["auc"] if found else None


def roc_auc(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """(n, auc, auc_hard) of a probability column against a 0/1 label."""
    hard = df.select(F.col(label), (F.col(score) > F.lit(threshold)).cast("int").alias("__h"))
    c = confusion_counts(hard, label, "__h")
    n = sum(c.values())
    return df.sparkSession.createDataFrame(
        [(n, exact_auc(df, label, score), hard_auc(c))], "n bigint, auc double, auc_hard double")


def approx_auc(df: DataFrame, label: str, score: str, tolerance: float = 0.005, bins: int = 1 << 16,
               low: float = 0.0, high: float = 1.0) -> tuple[int, float | None, float]:
    """Histogram ROC area for scores in [low, high]: (n, auc, error bound).

    Pairs in one bin count one half; bins whose scores are all equal are
    exact ties, so only mixed bins add to the bound. When the bound exceeds
    ``tolerance`` the exact computation is used instead.
    """
    s = F.col(score).cast("double")
    b = F.least(F.greatest(F.floor((s - F.lit(low)) / F.lit(high - low) * bins), F.lit(0)), F.lit(bins - 1))
    hist = (df.select(b.alias("bin"), s.alias("s"), F.col(label).alias("y"))
            .groupBy("bin").agg(F.count(F.when(F.col("y") == 1, 1)).alias("pos"),
                                F.count(F.when(F.col("y") == 0, 1)).alias("neg"),
                                F.min("s").alias("lo"), F.max("s").alias("hi"))
            .orderBy("bin").collect())
    pos = np.array([r["pos"] for r in hist], dtype=float)
    neg = np.array([r["neg"] for r in hist], dtype=float)
    mixed = np.array([r["lo"] != r["hi"] for r in hist], dtype=bool)
    n = int(pos.sum() + neg.sum())
    p_tot, n_tot = pos.sum(), neg.sum()
    if p_tot == 0 or n_tot == 0:
        return n, None, 0.0
    below = np.concatenate([[0.0], np.cumsum(neg)[:-1]])
    auc = float(np.sum(pos * (below + 0.5 * neg)) / (p_tot * n_tot))
    bound = float(np.sum((pos * neg)[mixed]) * 0.5 / (p_tot * n_tot))
    if bound > tolerance:
        return n, exact_auc(df, label, score), 0.0
    return n, auc, bound


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Precision, recall, F1 and support per class; accuracy; macro and weighted means."""
    c = confusion_counts(df, label, prediction)
    tp, fp, fn, tn = c["tp"], c["fp"], c["fn"], c["tn"]
    n = tp + fp + fn + tn

    def ratio(a, b):
        return a / b if b else 0.0

    def f1(p, r):
        return ratio(2 * p * r, p + r)

    classes = {}
    for name, (t, f_pos, f_neg) in {"0": (tn, fn, fp), "1": (tp, fp, fn)}.items():
        p, r = ratio(t, t + f_pos), ratio(t, t + f_neg)
        classes[name] = (p, r, f1(p, r), t + f_neg)
    acc = ratio(tp + tn, n)
    rows = [(k, *v) for k, v in classes.items()]
    rows.append(("accuracy", acc, acc, acc, n))
    rows.append(("macro avg", *[float(np.mean([classes[k][i] for k in classes])) for i in range(3)], n))
    rows.append(("weighted avg", *[ratio(sum(classes[k][i] * classes[k][3] for k in classes), n) for i in range(3)], n))
    return df.sparkSession.createDataFrame(
        rows, "label string, precision double, recall double, f1 double, support bigint")


def summarize(scores: Sequence[float | None]) -> tuple[float | None, float | None]:
    """Mean and population deviation of the present scores."""
    vals = np.array([s for s in scores if s is not None], dtype=float)
    if len(vals) == 0:
        return None, None
    return float(vals.mean()), float(vals.std())


def all_close(a: DataFrame, b: DataFrame, key: str, cols: Sequence[str], numeric: Sequence[str] = (),
              rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """(rows_a, rows_b, unmatched, mismatched, all_close) after a full outer join on ``key``.

    Numbers match when |a - b| <= atol + rtol |b|; other values when equal;
    null matches only null. The join shuffles both sides by key once.
    """
    left = a.select(F.col(key).alias("__k"), *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(1).alias("__a"))
    right = b.select(F.col(key).alias("__k"), *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(1).alias("__b"))
    j = left.join(right, "__k", "full_outer")
    diffs = []
    for c in cols:
        x, z = F.col(f"a_{c}"), F.col(f"b_{c}")
        if c in numeric:
            close = (x.isNull() & z.isNull()) | (
                x.isNotNull() & z.isNotNull()
                & ((F.isnan(x) & F.isnan(z)) | (F.abs(x - z) <= F.lit(atol) + F.lit(rtol) * F.abs(z))))
        else:
            close = x.eqNullSafe(z)
        diffs.append(F.when(~close, 1).otherwise(0))
    both = F.col("__a").isNotNull() & F.col("__b").isNotNull()
    mism = sum(diffs[1:], diffs[0]) if diffs else F.lit(0)
    return j.agg(
        F.count("__a").alias("rows_batch"), F.count("__b").alias("rows_stream"),
        F.count(F.when(~both, 1)).alias("unmatched"),
        F.coalesce(F.sum(F.when(both, mism)), F.lit(0)).cast("bigint").alias("mismatched"),
    ).withColumn("all_close", (F.col("unmatched") == 0) & (F.col("mismatched") == 0))
