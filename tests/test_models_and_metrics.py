import numpy as np
import pytest

from spark_tabular.operators.linalg import correlation_matrix, f_scores, fit_pca
from spark_tabular.operators.metrics import (
    approx_auc,
    classification_report,
    exact_auc,
    log_loss,
    roc_auc,
    summarize,
)
from spark_tabular.operators.models import DesignBlocks, LeastSquares, LinearGD, LogisticGD, LogisticNewton
from spark_tabular.operators.split import assign_folds, holdout


def frame(spark, x, y):
    x = np.atleast_2d(np.asarray(x, dtype=float).T).T
    names = [f"x{i}" for i in range(x.shape[1])]
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)]
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in [*names, "y"])), names


def test_one_step_descents(spark):
    df, f = frame(spark, [1.0, 2.0], [2.0, 4.0])
    m = LinearGD(0.1, 1).fit(df, f, "y")
    assert m.weights[0] == pytest.approx(0.5) and m.intercept == pytest.approx(0.3)
    df, f = frame(spark, [-1.0, 1.0], [0.0, 1.0])
    m = LogisticGD(0.1, 1).fit(df, f, "y")
    assert m.weights[0] == pytest.approx(0.05) and m.intercept == pytest.approx(0.0)


def numpy_logistic(x, y, rate, steps):
    w, b = np.zeros(x.shape[1]), 0.0
    for _ in range(steps):
        e = 1 / (1 + np.exp(-np.clip(x @ w + b, -500, 500))) - y
        w, b = w - rate * x.T @ e / len(y), b - rate * e.mean()
    return w, b


def test_descents_match_row_wise_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3))
    y = (x @ [1.0, -2.0, 0.5] + rng.normal(size=300) > 0).astype(float)
    df, f = frame(spark, x, y)
    w, b = numpy_logistic(x, y, 0.1, 25)
    m = LogisticGD(0.1, 25).fit(df.repartition(5), f, "y")
    assert np.allclose(m.weights, w, atol=1e-12) and m.intercept == pytest.approx(b, abs=1e-12)
    lw, lb = np.zeros(3), 0.0
    for _ in range(40):
        e = x @ lw + lb - y
        lw, lb = lw - 0.05 * x.T @ e / 300, lb - 0.05 * e.mean()
    m = LinearGD(0.05, 40).fit(df, f, "y")
    assert np.allclose(m.weights, lw, atol=1e-10)
    ols = LeastSquares().fit(df, f, "y")
    ref = np.linalg.lstsq(np.column_stack([x, np.ones(300)]), y, rcond=None)[0]
    assert np.allclose([*ols.weights, ols.intercept], ref, atol=1e-9)


def test_fold_models_equal_separate_fits(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 2))
    y = (x[:, 0] + rng.normal(size=120) > 0).astype(float)
    g = np.arange(120) % 3
    rows = [(float(a), float(b), float(t), int(k)) for (a, b), t, k in zip(x, y, g)]
    df = spark.createDataFrame(rows, "x0 double, x1 double, y double, g int")
    blocks = DesignBlocks(df, ["x0", "x1"], "y", group="g")
    models = LogisticGD(0.1, 10).fit_blocks(blocks, models=3, masked=True)
    blocks.release()
    for k in range(3):
        w, b = numpy_logistic(x[g != k], y[g != k], 0.1, 10)
        assert np.allclose(models[k].weights, w, atol=1e-12) and models[k].intercept == pytest.approx(b, abs=1e-12)


def test_newton_optimum_and_separation(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] - x[:, 1] + rng.normal(size=400) > 0).astype(float)
    df, f = frame(spark, x, y)
    m = LogisticNewton(C=1.0).fit(df, f, "y")
    w, b = np.array(m.weights), m.intercept
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad = np.concatenate([x.T @ (p - y) + w / 1.0, [np.sum(p - y)]])
    assert np.max(np.abs(grad)) < 1e-8
    sep, fs = frame(spark, [-2.0, -1.0, 1.0, 2.0], [0, 0, 1, 1])
    with pytest.raises(ArithmeticError):
        LogisticNewton(C=None).fit(sep, fs, "y")


def test_pca_closed_form(spark):
    df, f = frame(spark, [[1, 1], [2, 3], [3, 2], [4, 4]], [0, 0, 1, 1])
    model = fit_pca(df, f, 2)
    assert np.allclose(model.eigenvalues, [1.8, 0.2])
    pcs = [round(r["pc1"], 6) for r in model.transform(df).collect()]
    assert pcs == [-1.643168, 0.0, 0.0, 1.643168]
    v = np.asarray(model.vectors)
    assert np.allclose(v.T @ v, np.eye(2))


def test_f_score_and_constant_correlation(spark):
    df, f = frame(spark, [1.0, 2.0, 3.0, 4.0], [0, 0, 1, 1])
    assert f_scores(df, f, "y").first()["f_score"] == pytest.approx(8.0)
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(const, ["a", "b"]).collect()}
    assert corr == {("a", "a"): 1.0, ("a", "b"): 0.0, ("b", "a"): 0.0, ("b", "b"): 0.0}


def test_metrics_cases(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 0.5)], "y int, p double")
    assert log_loss(df, "y", "p").first()["log_loss"] == pytest.approx(0.346574, abs=1e-6)
    scored = spark.createDataFrame([(0, 0.1), (0, 0.6), (1, 0.7), (1, 0.8)], "y int, p double")
    r = roc_auc(scored, "y", "p").first()
    assert r["auc"] == pytest.approx(1.0) and r["auc_hard"] == pytest.approx(0.75)
    rep = {x["label"]: x for x in classification_report(
        scored.selectExpr("y", "cast(p > 0.5 as int) as h"), "y", "h").collect()}
    assert rep["0"]["f1"] == pytest.approx(2 / 3) and rep["1"]["f1"] == pytest.approx(0.8)
    assert rep["accuracy"]["precision"] == 0.75 and rep["weighted avg"]["support"] == 4
    assert summarize([0.5, 1.0]) == (0.75, 0.25)


def brute_auc(y, p):
    pos, neg = p[y == 1], p[y == 0]
    diff = pos[:, None] - neg[None, :]
    return float(((diff > 0) + 0.5 * (diff == 0)).mean())


def test_auc_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(11)
    p = np.round(rng.random(500), 2)
    y = (rng.random(500) < p).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "y int, p double")
    exact = brute_auc(y, p)
    assert exact_auc(df, "y", "p") == pytest.approx(exact, abs=1e-12)
    n, approx, bound = approx_auc(df, "y", "p", bins=64)
    assert n == 500 and abs(approx - exact) <= max(bound, 1e-12) + 1e-12 and abs(approx - exact) <= 0.005


def test_splits_are_repeatable(spark):
    ids = spark.range(20000).withColumnRenamed("id", "k")
    a = {r["k"]: r["side"] for r in holdout(ids, "k").collect()}
    b = {r["k"]: r["side"] for r in holdout(ids.repartition(7), "k").collect()}
    assert a == b and 0.19 <= sum(v == "test" for v in a.values()) / 20000 <= 0.21
    folds = assign_folds(ids, "k").groupBy("fold").count().collect()
    assert len(folds) == 10 and all(1800 <= r["count"] <= 2200 for r in folds)


def test_descent_takes_all_steps_gradients_in_two_passes():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5))
    rows = np.column_stack([x, rng.random(400) < 1 / (1 + np.exp(-x[:, 0])), np.zeros(400)])

    class Block:
        """All rows in one block, without a session."""

        d, features = 5, list("abcde")

        def reduce(self, fn):
            return fn(rows)

    class Counted(LogisticGD):
        taken = []

        def _terms(self, blocks, points, curved, masked):
            self.taken.append(points.shape[1])
            return super()._terms(blocks, points, curved, masked)

    model = Counted(0.1, 1000).fit_blocks(Block())[0]
    w, x1 = np.zeros(6), np.column_stack([x, np.ones(400)])
    for _ in range(1000):
        w -= 0.1 * x1.T @ (1 / (1 + np.exp(-x1 @ w)) - rows[:, 5]) / 400
    assert [*model.weights, model.intercept] == pytest.approx(w, abs=1e-10)
    assert Counted.taken.count(1000) <= 2
