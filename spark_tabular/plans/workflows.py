"""End-to-end workflows: train and score, cross-validate, compare, regress.

Each workflow is a handful of Spark jobs: the preparation's aggregate
passes, a few passes over persisted blocks for the descent, and projections to
score. Scored rows are written with Spark's parallel CSV writer.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tabular.functions.columns import classify
from spark_tabular.operators.frame import dedupe_by_key, drop_incomplete
from spark_tabular.operators.linalg import PCAModel, fit_pca, fit_pca_with_label, fix_signs, select_k_best
from spark_tabular.operators.metrics import (
    classification_report,
    grouped_auc,
    mean_squared_error,
    summarize,
)
from spark_tabular.operators.models import (
    DesignBlocks,
    LinearGD,
    LinearModel,
    LogisticGD,
    _summary,
    linear_gd_from_summary,
    max_stable_rate,
)
from spark_tabular.operators.scale import fit_standardizer
from spark_tabular.operators.split import fold_expr, side_expr
from spark_tabular.plans import listings as L
from spark_tabular.plans.recipes import BASELINE_FILLED, COMPACT, FULL, Preparation, PreparedModel, Recipe
from spark_tabular.session import checkpoint_root, spread


# The ways to train and score listings that the library offers, as arguments of train_and_score.
FORMS = {
    "baseline": {"recipe": BASELINE_FILLED},
    "full": {"recipe": FULL},
    "compact": {"recipe": COMPACT},
    "pca": {"recipe": BASELINE_FILLED, "steps": 3000, "k_pca": 42},
}


def prepare_scoring(train_prep: PreparedModel, score: DataFrame, refit: bool, align: bool | None = None, key: str = L.KEY) -> DataFrame:
    """Score-side features bound by name to the training features.

    ``refit=True`` prepares the scoring table with its own statistics, so a
    scoring batch stands alone; ``refit=False`` reuses the training ones. The
    table's own flags and verification tokens make its features too, and a
    training feature that is not among them is an error; with ``align`` (by
    default as the recipe says) the training table decides them, and what a
    scoring row lacks is 0.
    """
    if not refit:
        return train_prep.transform(spread(score), keep=[key])
    align = train_prep.recipe.align if align is None else align
    own, features = Preparation(train_prep.recipe, key=key, label=L.LABEL).fit_transform(score, like=train_prep if align else None)
    missing = [c for c in train_prep.features if c not in own.features]
    if missing:
        raise KeyError(f"training features absent from the scoring table: {missing}")
    return features.select(key, *train_prep.features)


def restandardized(pca: PCAModel, df: DataFrame) -> PCAModel:
    """The same loadings with centring and scaling taken from ``df`` itself."""
    stats = fit_standardizer(df, pca.columns, ddof=1)
    means = [stats[c][0] or 0.0 for c in pca.columns]
    scales = [(stats[c][1] or 0.0) if s != 0 else 0.0 for c, s in zip(pca.columns, pca.scales)]
    return PCAModel(pca.columns, means, scales, pca.eigenvalues, pca.vectors, pca.n)


def fit_scorer(train: DataFrame, recipe: Recipe | str = FULL, rate: float = 0.1, steps: int = 1000,
               k_pca: int | None = None):
    """Preparation, optional PCA and logistic model, all fitted on ``train``."""
    prep, x = Preparation(recipe).fit_transform(train)
    features, pca = prep.features, None
    if k_pca:
        pca = fit_pca(x, prep.features, k_pca, scale=True)
        x = pca.transform(x, keep=[L.KEY, L.LABEL])
        features = [f"pc{j + 1}" for j in range(pca.k)]
    model = LogisticGD(rate, steps).fit(x, features, L.LABEL)
    return prep, pca, model


def train_and_score(train: DataFrame, score: DataFrame, recipe: Recipe | str = FULL, refit: bool = True,
                    rate: float = 0.1, steps: int = 1000, k_pca: int | None = None, store: str | None = None,
                    align: bool | None = None) -> DataFrame:
    """(id, expensive) for each distinct scoring id: the predicted probability.

    ``refit`` and ``align`` tell how the scoring table is prepared (see ``prepare_scoring``).
    ``store`` names a folder for the model: its weights and, with PCA, the
    component loadings.
    """
    prep, pca, model = fit_scorer(train, recipe, rate, steps, k_pca)
    if store:
        model_terms(train.sparkSession, model).write.mode("overwrite").parquet(f"{store}/weights")
        if pca is not None:
            pca.loadings(train.sparkSession).write.mode("overwrite").parquet(f"{store}/loadings")
    xs = prepare_scoring(prep, score, refit, align)
    if pca is not None:
        xs = (restandardized(pca, xs) if refit else pca).transform(xs, keep=[L.KEY])
    scored = xs.select(L.KEY, model.probability().alias("expensive"))
    return dedupe_by_key(scored, L.KEY)


def holdout_auc(df: DataFrame, recipe: Recipe | str = FULL, test_size: float = 0.2, seed: int = 42,
                rate: float = 0.1, steps: int = 1000) -> DataFrame:
    """(n_train, n_test, auc): quality of train-and-score on listings that it has not seen."""
    sided = df.withColumn("side", side_expr(L.KEY, test_size, seed))
    train, test = (sided.where(F.col("side") == s).drop("side") for s in ("train", "test"))
    scored = train_and_score(train, test.drop(L.LABEL), recipe, True, rate, steps, align=True)
    labels = dedupe_by_key(test.select(L.KEY, L.LABEL), L.KEY)
    joined = scored.withColumnRenamed("expensive", "p").join(labels, L.KEY).select(L.LABEL, "p", F.lit(0).alias("all"))
    found = grouped_auc(joined, L.LABEL, "p", "all", threshold=0.5)
    n_train = train.select(L.KEY).distinct().count()
    return df.sparkSession.createDataFrame(
        [(n_train, labels.count(), found[0]["auc"] if found else None)], "n_train bigint, n_test bigint, auc double")


def compare_preparations(df: DataFrame, forms: dict[str, dict] = FORMS, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """(preparation, auc, rank): which form of train-and-score does best on listings that none of them has seen.

    All forms train and score on the same two sides of one split. Their scores
    are ranked together, in one sort by form and score. Forms of equal area
    share the smaller rank; without both classes on the test side, area and
    rank are null.
    """
    sided = df.withColumn("side", side_expr(L.KEY, test_size, seed))
    train, test = (sided.where(F.col("side") == s).drop("side") for s in ("train", "test"))
    labels = dedupe_by_key(test.select(L.KEY, L.LABEL), L.KEY)
    checkpoint_root(df.sparkSession)

    def run(name: str) -> DataFrame:
        found = train_and_score(train, test.drop(L.LABEL), align=True, **forms[name])
        return found.select(L.KEY, F.col("expensive").alias("p"), F.lit(name).alias("preparation"))

    # Two at a time: one form's jobs fill the cores while the other's are planned.
    with ThreadPoolExecutor(2) as pool:
        scored = list(pool.map(inheritable_thread_target(run), forms))
    joined = reduce(DataFrame.unionByName, scored).join(labels, L.KEY)
    areas = {r["group"]: r["auc"] for r in grouped_auc(joined, L.LABEL, "p", "preparation")}
    known = [a for a in areas.values() if a is not None]
    rows = [(name, area, None if area is None else 1 + sum(a > area for a in known)) for name in forms for area in [areas.get(name)]]
    return df.sparkSession.createDataFrame(rows, "preparation string, auc double, rank int")


def cross_validate(df: DataFrame, recipe: Recipe | str = FULL, k_pca: int = 20, k_best: int = 10,
                   folds: int = 10, seed: int = 2023, rate: float = 0.1, steps: int = 1000) -> DataFrame:
    """Per-fold ROC area after preparation, PCA and univariate selection.

    Preparation, PCA and selection are fitted
    once on all rows before the folds are cut. All fold models train in the
    same passes: each row's gradient is masked out of its own fold's model.
    """
    spark = df.sparkSession
    prep, x = Preparation(recipe).fit_transform(df)
    pca, scores = fit_pca_with_label(x, prep.features, L.LABEL, k_pca, scale=True)
    chosen = select_k_best(scores, k_best)
    pcs = pca.transform(x, keep=[L.KEY, L.LABEL])
    names = [f"pc{j + 1}" for j in chosen]
    design = pcs.select(L.KEY, L.LABEL, *names, fold_expr(L.KEY, folds, seed).alias("fold"))
    blocks = DesignBlocks(design, names, L.LABEL, group="fold")
    try:
        models = LogisticGD(rate, steps).fit_blocks(blocks, models=folds, masked=True)
    finally:
        blocks.release()
    prob = F.lit(None).cast("double")
    for k, m in enumerate(models):
        prob = F.when(F.col("fold") == k, m.probability()).otherwise(prob)
    scored = design.select("fold", L.LABEL, prob.alias("p"))
    per_fold = grouped_auc(scored, L.LABEL, "p", "fold", threshold=0.5)
    mean, std = summarize([r["auc"] for r in per_fold])
    rows = [(int(r["group"]), r["n"], r["auc"], r["auc_hard"], mean, std) for r in per_fold]
    return spark.createDataFrame(
        rows, "fold int, n bigint, auc double, auc_hard double, mean_auc double, std_auc double")


def compare_models(df: DataFrame, recipe: Recipe | str = FULL, test_size: float = 0.2, seed: int = 42,
                   steps: int = 3000) -> DataFrame:
    """Own solvers against established solvers on one holdout split.

    * PCA (k = 2) against MLlib's PCA of the same standardized rows: largest
      absolute loading difference after fixing signs.
    * Linear descent (rate 0.01, 3000 steps) against MLlib's least squares: test MSE.
    * Logistic descent (rate 0.1, 3000 steps) against MLlib's logistic regression
      with an L2 penalty (C = 1): test class reports, and the probabilities of
      the five test listings with the smallest ids.
    Returns (comparison, model, metric, value) rows.
    """
    from pyspark.ml.feature import PCA as MLPCA
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    spark = df.sparkSession
    prep, x = Preparation(recipe).fit_transform(df)
    x = x.withColumn("side", side_expr(L.KEY, test_size, seed))
    x = x.persist()
    feats = prep.features
    train, test = x.where(F.col("side") == "train"), x.where(F.col("side") == "test")
    rows = []
    own = fit_pca(train, feats, 2, scale=True)
    z = train.select(*[((F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)).alias(c)
                       for c, m, s in zip(own.columns, own.means, own.scales)])
    vec = VectorAssembler(inputCols=feats, outputCol="v").transform(z)
    ml = MLPCA(k=2, inputCol="v", outputCol="p").fit(vec)
    ml_vecs, own_vecs = fix_signs(ml.pc.toArray()), np.asarray(own.vectors)
    diff = float(np.max(np.abs(ml_vecs - own_vecs)))
    close = bool(np.all(np.abs(own_vecs - ml_vecs) <= 1e-8 + 1e-5 * np.abs(ml_vecs)))
    rows += [("pca", "own_vs_mllib", "max_abs_loading_diff", diff),
             ("pca", "own_vs_mllib", "all_close", float(close))]
    lin = LinearGD(0.01, 3000).fit(train, feats, L.LABEL)
    design = VectorAssembler(inputCols=feats, outputCol="v").transform(train).select("v", F.col(L.LABEL).cast("double").alias("y"))
    # MLlib's solver also takes collinear features, such as a count and its parts.
    ols = LinearRegression(featuresCol="v", labelCol="y", solver="normal").fit(design)
    ridge = LogisticRegression(featuresCol="v", labelCol="y", regParam=1.0 / design.count(), standardization=False, maxIter=200).fit(design)
    for name, m in (("linear_gd", lin), ("mllib_least_squares", LinearModel(feats, ols.coefficients.tolist(), float(ols.intercept)))):
        mse = mean_squared_error(test.select(L.LABEL, m.score().alias("pred")), L.LABEL, "pred").first()["mse"]
        rows.append(("linear", name, "test_mse", mse))
    gd = LogisticGD(0.1, steps).fit(train, feats, L.LABEL)
    for name, m in (("logistic_gd", gd), ("mllib_logistic_l2", LinearModel(feats, ridge.coefficients.tolist(), float(ridge.intercept)))):
        scored = test.select(L.LABEL, classify(m.probability()).alias("pred"))
        for r in classification_report(scored, L.LABEL, "pred").collect():
            for metric in ("precision", "recall", "f1"):
                rows.append(("logistic", name, f"{r['label']}_{metric}", float(r[metric])))
        few = test.select(L.KEY, m.probability().alias("p")).distinct().orderBy(L.KEY).limit(5).collect()
        rows += [("logistic", name, f"probability_{r[L.KEY]}", float(r["p"])) for r in few]
    x.unpersist()
    return spark.createDataFrame(rows, "comparison string, model string, metric string, value double")


def complete_case_regression(df: DataFrame, features: Sequence[str] = tuple(L.COMPLETE_CASE_FEATURES),
                             label: str = L.LABEL, rate: float = 0.005, steps: int = 6000) -> DataFrame:
    """Least squares and fixed-step descent on raw columns of fully complete rows.

    Descent runs on unscaled columns, so it is only stable when rate x the
    largest eigenvalue of X1^T X1 / n stays under 2; otherwise its weights
    are null rather than overflowed numbers.
    """
    rows_df = drop_incomplete(df)
    features = list(features)
    n, (g, c, _) = _summary(rows_df, features, label)
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([(t, None, None) for t in [*features, "intercept"]],
                                     "term string, ols_weight double, gd_weight double")
    ols = np.linalg.solve(g, c) if np.linalg.matrix_rank(g) == g.shape[0] else np.full(len(features) + 1, np.nan)
    gd = linear_gd_from_summary(n, g, c, rate, steps) if rate <= max_stable_rate(n, g) else None
    terms = [*features, "intercept"]
    out = [(t, None if np.isnan(ols[i]) else float(ols[i]), None if gd is None else float(gd[i]))
           for i, t in enumerate(terms)]
    return spark.createDataFrame(out, "term string, ols_weight double, gd_weight double")


def model_terms(spark, model: LinearModel) -> DataFrame:
    return spark.createDataFrame(model.terms(), "term string, weight double")
