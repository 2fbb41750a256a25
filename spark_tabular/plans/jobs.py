"""Batch jobs over a folder of listing tables.

Every job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet``, and returns a DataFrame. Jobs that must leave
files behind (CSV exports, quarantine tables, merged tables) write them
under a fresh folder in the session's checkpoint root and return what they
wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.functions.columns import (
    age_in_days,
    bathroom_score,
    classify,
    linear_score,
    list_length,
    logistic_probability,
    parse_percent,
    response_time_score,
    room_type_score,
)
from spark_tabular.operators.dictionary import CategoryDictionary
from spark_tabular.operators.encode import first_tokens, flag_expr, multi_hot_exprs, one_hot_categories, one_hot_exprs
from spark_tabular.operators.frame import (
    dedupe_by_key,
    drop_columns,
    drop_incomplete,
    keep_numeric,
    numeric_columns,
)
from spark_tabular.operators.impute import fill_by_type, fill_constant, fill_median, fill_mode
from spark_tabular.operators.linalg import (
    correlation_matrix,
    f_scores,
    fit_pca,
    fit_pca_with_label,
    select_k_best,
)
from spark_tabular.operators.merge import VersionedTable
from spark_tabular.operators.metrics import (
    approx_auc,
    classification_report,
    grouped_auc,
    log_loss,
    mean_squared_error,
    roc_auc,
    summarize,
)
from spark_tabular.operators.models import LeastSquares, LinearGD, LogisticGD, LogisticNewton
from spark_tabular.operators.outliers import find_outliers, replace_outliers
from spark_tabular.operators.scale import min_max_scale, standardize
from spark_tabular.operators.split import fold_expr, side_expr
from spark_tabular.operators.stats import approx_medians, column_stats, exact_medians, missing_profile
from spark_tabular.operators.validate import clean, nan_rules, quarantine
from spark_tabular.plans import listings as L
from spark_tabular.plans.recipes import BASELINE, BASELINE_FILLED, COMPACT, FULL, Preparation, detect_listing_flags
from spark_tabular.plans.workflows import (
    compare_models,
    compare_preparations,
    complete_case_regression,
    cross_validate,
    holdout_auc,
    model_terms,
    train_and_score,
)
from spark_tabular.session import run_folder
from spark_tabular.sources.csv import read_predictions, read_table, write_predictions, write_table
from spark_tabular.sources.tables import read_parquet_table


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "listings")


def _stat_cols(df: DataFrame) -> list[str]:
    return L.stat_columns(numeric_columns(df))


# ------------------------------------------------------------------ projections


def drop_listing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Listings without the columns the full preparation never uses; id kept."""
    return drop_columns(_listings(spark, folder),
                        ["host_id", "property_type", "has_availability", "first_review", "last_review", "license"])


def keep_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Listings' numeric columns and the key; every text column dropped."""
    return keep_numeric(_listings(spark, folder), key=L.KEY)


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows with no null (or NaN) cell in any column."""
    return drop_incomplete(_listings(spark, folder))


def dedupe_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing id (repeated export rows are exact copies)."""
    return dedupe_by_key(_listings(spark, folder), L.KEY)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each listing table, from one counting pass each."""
    parts = []
    for name in ("listings", "new_listings", "listing_scrapes"):
        t = read_parquet_table(spark, folder, name)
        parts.append(t.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), "rows", F.lit(len(t.columns)).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null, NaN and blank cells per table and column."""
    out = None
    for name in ("listings", "new_listings", "listing_scrapes"):
        p = missing_profile(read_parquet_table(spark, folder, name), name)
        out = p if out is None else out.unionByName(p)
    return out


# ------------------------------------------------------------------------ fills


def fill_constant_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values replaced by the full preparation's constants."""
    df = _listings(spark, folder).select(L.KEY, *L.CONSTANT_FILL)
    return fill_constant(df, L.CONSTANT_FILL)


def fill_median_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numeric values replaced by each column's exact median."""
    df = _listings(spark, folder).select(L.KEY, *L.MEDIAN_FILL)
    return fill_median(df, L.MEDIAN_FILL)


def fill_mode_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Null t/f flags replaced by each column's most frequent value."""
    cols = ["host_is_superhost", "host_has_profile_pic", "instant_bookable"]
    return fill_mode(_listings(spark, folder).select(L.KEY, *cols), cols)


def fill_by_type_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Missing review figures: text 'No Review', numbers 0."""
    cols = [*L.REVIEW_SCORES, "reviews_per_month"]
    return fill_by_type(_listings(spark, folder).select(L.KEY, *cols), cols)


# -------------------------------------------------------------- column encoders


def parse_host_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Response and acceptance rates as numbers on the 0-100 scale."""
    return _listings(spark, folder).select(
        L.KEY, parse_percent("host_response_rate").alias("host_response_rate"),
        parse_percent("host_acceptance_rate").alias("host_acceptance_rate"))


def response_time_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host response time on the fixed 1-4 scale."""
    return _listings(spark, folder).select(
        L.KEY, response_time_score("host_response_time").alias("host_response_time_score"))


def room_type_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Room type on the fixed ordinal scale."""
    return _listings(spark, folder).select(L.KEY, room_type_score("room_type").alias("room_type_score"))


def bathroom_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bathroom text as a number weighting shared and private baths."""
    return _listings(spark, folder).select(L.KEY, bathroom_score("bathrooms_text").alias("bathrooms_text_score"))


def encode_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """(id, column, flag) for every column whose values are exactly {t, f}."""
    df = _listings(spark, folder)
    flags = detect_listing_flags(df)
    if not flags:
        return spark.createDataFrame([], "id bigint, column string, flag int")
    cells = F.array(*[F.struct(F.lit(c).alias("column"), flag_expr(c).alias("flag")) for c in flags])
    return df.select(L.KEY, F.explode(cells).alias("c")).select(L.KEY, "c.column", "c.flag")


def host_age_days(spark: SparkSession, folder: str) -> DataFrame:
    """Host account age in whole days at the snapshot; unknown dates 0.5."""
    return _listings(spark, folder).select(L.KEY, age_in_days("host_since", L.AS_OF, 0.5).alias("host_age"))


def min_max_scale_host_age(spark: SparkSession, folder: str) -> DataFrame:
    """Host age scaled to 0-1 over the whole table."""
    ages = _listings(spark, folder).select(L.KEY, age_in_days("host_since", L.AS_OF, 0.5).alias("host_since_scaled"))
    return min_max_scale(ages, ["host_since_scaled"])


def amenity_count(spark: SparkSession, folder: str) -> DataFrame:
    """Items in each listing's amenities list; null counts as empty."""
    return _listings(spark, folder).select(L.KEY, list_length("amenities").alias("amenities"))


def _indicator_cells(df: DataFrame, named) -> DataFrame:
    if not named:
        return df.sparkSession.createDataFrame([], "id bigint, feature string, value int")
    cells = F.array(*[F.struct(F.lit(name).alias("feature"), expr.alias("value")) for name, expr in named])
    return df.select(L.KEY, F.explode(cells).alias("c")).select(L.KEY, "c.feature", "c.value")


def one_hot_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """(id, feature, value): one 0/1 indicator per room type found."""
    df = _listings(spark, folder)
    cats = one_hot_categories(df, "room_type")
    exprs = one_hot_exprs("room_type", cats, "room_type")
    return _indicator_cells(df, [(f"room_type_{v}", e) for v, e in zip(cats, exprs)])


def index_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Number of each listing's licence text and how many listings share it, to find reused registrations."""
    df = _listings(spark, folder).select(L.KEY, "license")
    return CategoryDictionary.fit(df, "license").encode(df, "license").drop("license")


def first_verification_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The first three distinct verification kinds met, reading by id."""
    tokens = first_tokens(_listings(spark, folder), "host_verifications", [L.KEY], 3)
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(tokens)], "rank int, token string")


def verification_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """(id, feature, value): which of the first three kinds the host's text contains."""
    df = _listings(spark, folder)
    tokens = first_tokens(df, "host_verifications", [L.KEY], 3)
    exprs = multi_hot_exprs("host_verifications", tokens, "host_verification_", "substring")
    return _indicator_cells(df, [(f"host_verification_{t}", e) for t, e in zip(tokens, exprs)])


# ----------------------------------------------------------------------- splits


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """(id, side): a repeatable 80/20 split of distinct ids."""
    ids = _listings(spark, folder).select(L.KEY).distinct()
    return ids.select(L.KEY, side_expr(L.KEY, 0.2, 42).alias("side"))


def assign_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    """(id, fold): ten repeatable cross-validation folds of distinct ids."""
    ids = _listings(spark, folder).select(L.KEY).distinct()
    return ids.select(L.KEY, fold_expr(L.KEY, 10, 2023).alias("fold"))


# ---------------------------------------------------------- fixed-model scoring


def _fixed_probability() -> F.Column:
    weights, intercept = L.FIXED_LOGISTIC
    return logistic_probability(linear_score(weights, intercept))


def _fixed_prediction() -> F.Column:
    weights, intercept = L.FIXED_LINEAR
    return linear_score(weights, intercept)


def _eval_rows(df: DataFrame) -> DataFrame:
    return drop_incomplete(df, list(L.FIXED_LOGISTIC[0]))


def linear_predict(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed linear model on every listing; null when an input is missing."""
    return _listings(spark, folder).select(L.KEY, F.when(~_missing3(), _fixed_prediction()).alias("prediction"))


def _missing3() -> F.Column:
    cond = F.lit(False)
    for c, is_double in (("accommodates", False), ("bedrooms", True), ("beds", True)):
        cond = cond | F.col(c).isNull() | (F.isnan(F.col(c)) if is_double else F.lit(False))
    return cond


def logistic_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed logistic model's probability for every listing."""
    return _listings(spark, folder).select(L.KEY, F.when(~_missing3(), _fixed_probability()).alias("probability"))


def classify_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 predictions of the fixed model at threshold 0.5 (strictly above)."""
    p = F.when(~_missing3(), _fixed_probability())
    return _listings(spark, folder).select(L.KEY, classify(p).alias("prediction"))


def log_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    """Binary cross-entropy of the fixed model on complete rows."""
    rows = _eval_rows(_listings(spark, folder)).select(L.LABEL, _fixed_probability().alias("p"))
    return log_loss(rows, L.LABEL, "p")


def mean_squared_error_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared error of the fixed linear model on complete rows."""
    rows = _eval_rows(_listings(spark, folder)).select(L.LABEL, _fixed_prediction().alias("pred"))
    return mean_squared_error(rows, L.LABEL, "pred")


def roc_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of the fixed model, from probabilities and hard labels."""
    rows = _eval_rows(_listings(spark, folder)).select(L.LABEL, _fixed_probability().alias("p"))
    return roc_auc(rows, L.LABEL, "p")


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of the fixed model from a bounded histogram (error under 0.005)."""
    rows = _eval_rows(_listings(spark, folder)).select(L.LABEL, _fixed_probability().alias("p"))
    n, auc, _ = approx_auc(rows, L.LABEL, "p", tolerance=0.005)
    return spark.createDataFrame([(n, auc)], "n bigint, auc double")


def classification_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the fixed model."""
    rows = _eval_rows(_listings(spark, folder)).select(L.LABEL, classify(_fixed_probability()).alias("pred"))
    return classification_report(rows, L.LABEL, "pred")


def summarize_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold ROC area of the fixed model (fold = id mod 10), with mean and deviation."""
    rows = _eval_rows(_listings(spark, folder)).select(
        F.pmod(F.col(L.KEY), F.lit(10)).cast("int").alias("fold"), L.LABEL, _fixed_probability().alias("p"))
    per = grouped_auc(rows, L.LABEL, "p", "fold")
    mean, std = summarize([r["auc"] for r in per])
    return spark.createDataFrame([(int(r["group"]), r["n"], r["auc"], mean, std) for r in per],
                                 "fold int, n bigint, auc double, mean_auc double, std_auc double")


# --------------------------------------------------------------------- I/O jobs


def csv_round_trip_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings written as headed CSV and read back with their declared types."""
    df = _listings(spark, folder)
    path = f"{run_folder(spark, 'listings-csv')}/listings"
    write_table(df, path)
    return read_table(spark, path, df.schema)


def export_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed model's probabilities for new listings as the submission CSV."""
    df = read_parquet_table(spark, folder, "new_listings")
    scored = dedupe_by_key(df.select(L.KEY, F.when(~_missing3(), _fixed_probability()).alias("expensive")), L.KEY)
    path = f"{run_folder(spark, 'predictions')}/predictions"
    write_predictions(scored, path)
    return read_predictions(spark, path)


def validate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Bad cells of the listings, quarantined; a clean copy is written beside them."""
    df = _listings(spark, folder)
    root = run_folder(spark, "validate-listings")
    rules = L.VALIDATION_RULES | nan_rules(df)
    bad = dedupe_by_key(quarantine(df, L.KEY, rules), [L.KEY, "column"])
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    clean(df, rules).write.mode("overwrite").parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantine")


def upsert_current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot listings merged with the scrape feed: each listing's current version."""
    base_cols = [c for c in read_parquet_table(spark, folder, "new_listings").columns if c != L.KEY]
    listings = dedupe_by_key(_listings(spark, folder).drop(L.LABEL), L.KEY)
    new = dedupe_by_key(read_parquet_table(spark, folder, "new_listings"), L.KEY)
    base = listings.unionByName(new).select(
        F.col(L.KEY).alias(L.FEED_KEY), F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("bigint").alias("source_scrape_id"), *base_cols)
    feed = read_parquet_table(spark, folder, "listing_scrapes").select(
        L.FEED_KEY, F.col("scraped_at").alias("updated_at"), F.col(L.SCRAPE_KEY).alias("source_scrape_id"),
        *base_cols)
    table = VersionedTable(spark, f"{run_folder(spark, 'current-listings')}/table")
    table.commit(base, 0)
    table.merge(feed, L.FEED_KEY, ["updated_at", "source_scrape_id"], version=1)
    return table.read().select(L.FEED_KEY, *base_cols, "updated_at")


# ------------------------------------------------------------------- statistics


def column_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, exact median, mode, min and max per numeric column."""
    df = _listings(spark, folder)
    return column_stats(df, _stat_cols(df))


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric column as (x - mean) / population deviation."""
    df = _listings(spark, folder)
    return standardize(df, _stat_cols(df), ddof=0, keep=[L.KEY])


def find_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric values more than three sample deviations from their column mean."""
    df = _listings(spark, folder)
    return find_outliers(df, _stat_cols(df), L.KEY, 3.0)


def replace_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outlying numeric values replaced by their column's exact median, one pass."""
    df = _listings(spark, folder)
    return replace_outliers(df, _stat_cols(df), 3.0, keep=[L.KEY])


def scoring_statistics_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and exact median of each numeric column in training vs scoring listings."""
    train = _listings(spark, folder)
    score = read_parquet_table(spark, folder, "new_listings")
    cols = _stat_cols(train)
    out = []
    for df in (train, score):
        mean_row = df.agg(*[F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(c)
                            for c in cols]).first()
        out.append(({c: mean_row[c] for c in cols}, exact_medians(df, cols)))
    (tm, tmed), (sm, smed) = out
    return spark.createDataFrame([(c, tm[c], sm[c], tmed[c], smed[c]) for c in cols],
                                 "column string, train_mean double, score_mean double, "
                                 "train_median double, score_median double")


def approx_column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate medians of the fill columns, rank error at most 0.1% of n."""
    meds = approx_medians(_listings(spark, folder), L.MEDIAN_FILL, rank_error=0.001)
    return spark.createDataFrame([(c, meds[c]) for c in L.MEDIAN_FILL], "column string, median double")


def _profile_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = _listings(spark, folder)
    return drop_incomplete(df, L.PROFILE_COLUMNS)


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of the twelve profile columns (144 ordered pairs)."""
    return correlation_matrix(_profile_rows(spark, folder), L.PROFILE_COLUMNS)


def pca_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top three standardized principal components: eigenvalues and loadings."""
    return fit_pca(_profile_rows(spark, folder), L.PROFILE_COLUMNS, 3, scale=True).loadings(spark)


def centered_pca_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Top three components of the centred, unscaled columns."""
    return fit_pca(_profile_rows(spark, folder), L.PROFILE_COLUMNS, 3, scale=False).loadings(spark)


def pca_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete listing projected on its first three standardized components."""
    rows = _profile_rows(spark, folder)
    return fit_pca(rows, L.PROFILE_COLUMNS, 3, scale=True).transform(rows, keep=[L.KEY])


def f_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Univariate F score of each profile column against the label."""
    return f_scores(_profile_rows(spark, folder), L.PROFILE_COLUMNS, L.LABEL)


def select_k_best_components(spark: SparkSession, folder: str) -> DataFrame:
    """The four of eight standardized components most related to the label."""
    model, scores = fit_pca_with_label(_profile_rows(spark, folder), L.PROFILE_COLUMNS, L.LABEL, 8)
    keep = select_k_best(scores, 4)
    return spark.createDataFrame([(j + 1, scores[j]) for j in keep], "component int, f_score double")


# ----------------------------------------------------------------------- models


def _design(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Complete design rows with the four features standardized (population)."""
    rows = drop_incomplete(_listings(spark, folder), L.DESIGN_FEATURES)
    z = standardize(rows, L.DESIGN_FEATURES, ddof=0, keep=[L.LABEL])
    return z, list(L.DESIGN_FEATURES)


def linear_gd_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Linear model by 3000 fixed steps of full-batch descent at rate 0.01."""
    z, feats = _design(spark, folder)
    return model_terms(spark, LinearGD(0.01, 3000).fit(z, feats, L.LABEL))


def least_squares_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary least squares on the standardized design set."""
    z, feats = _design(spark, folder)
    return model_terms(spark, LeastSquares().fit(z, feats, L.LABEL))


def logistic_gd_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic model by 1000 fixed steps of full-batch descent at rate 0.1."""
    z, feats = _design(spark, folder)
    return model_terms(spark, LogisticGD(0.1, 1000).fit(z, feats, L.LABEL))


def logistic_l2_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Converged L2-penalised logistic model (C = 1)."""
    z, feats = _design(spark, folder)
    return model_terms(spark, LogisticNewton(C=1.0).fit(z, feats, L.LABEL))


def logistic_mle_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised maximum-likelihood logistic model; fails on separable classes."""
    z, feats = _design(spark, folder)
    return model_terms(spark, LogisticNewton(C=None).fit(z, feats, L.LABEL))


def complete_case_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares and descent weights on four raw columns of complete rows."""
    return complete_case_regression(_listings(spark, folder))


# ---------------------------------------------------------------- preparations


def _prepared(spark: SparkSession, folder: str, recipe) -> DataFrame:
    df = _listings(spark, folder)
    return Preparation(recipe).fit_transform(df)[1]


def _prepared_with_gaps(spark: SparkSession, folder: str, recipe) -> DataFrame:
    """The recipe's features even where some stay missing (those cells are null)."""
    df = _listings(spark, folder)
    return Preparation(replace(recipe, require_complete=False)).fit_transform(df)[1]


def prepare_features_full(spark: SparkSession, folder: str) -> DataFrame:
    """Listings as the 47 standardized features of the full preparation."""
    return _prepared(spark, folder, FULL)


def prepare_features_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Listings as the baseline preparation's features; cells it leaves unfilled stay null."""
    return _prepared_with_gaps(spark, folder, BASELINE)


def prepare_features_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Listings as the 29 standardized features of the compact preparation."""
    return _prepared(spark, folder, COMPACT)


# --------------------------------------------------------------- train & score


def _train_score(spark: SparkSession, folder: str, job: str, **kw) -> DataFrame:
    train = _listings(spark, folder)
    score = read_parquet_table(spark, folder, "new_listings")
    root = run_folder(spark, job)
    scored = train_and_score(train, score, store=f"{root}/model", **kw)
    path = f"{root}/predictions"
    write_predictions(scored, path)
    return read_predictions(spark, path)


def train_and_score_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full preparation, logistic descent, new listings scored with their own statistics."""
    return _train_score(spark, folder, "train-score-full", recipe=FULL, refit=True)


def train_and_score_frozen(spark: SparkSession, folder: str) -> DataFrame:
    """Full preparation; new listings scored with the training statistics."""
    return _train_score(spark, folder, "train-score-frozen", recipe=FULL, refit=False)


def train_and_score_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline preparation with every gap filled, and logistic descent."""
    return _train_score(spark, folder, "train-score-baseline", recipe=BASELINE_FILLED, refit=True)


def holdout_roc_auc_full(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of the full train-and-score model on a fifth of the labelled listings."""
    return holdout_auc(_listings(spark, folder), FULL)


def train_and_score_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact preparation (29 features) and logistic descent."""
    return _train_score(spark, folder, "train-score-compact", recipe=COMPACT, refit=True)


def train_and_score_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline preparation, 42 principal components, 3000 descent steps."""
    return _train_score(spark, folder, "train-score-pca", recipe=BASELINE_FILLED, refit=True, steps=3000, k_pca=42)


def cross_validate_pca_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-fold ROC area after full preparation, 20 components and the best 10."""
    return cross_validate(_listings(spark, folder), FULL, k_pca=20, k_best=10, folds=10, seed=2023)


def compare_preparations_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline, full, compact and PCA forms ranked by ROC area on a fifth of the labelled listings."""
    return compare_preparations(_listings(spark, folder))


def compare_models_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Own PCA, linear and logistic fits against established solvers on an 80/20 holdout."""
    return compare_models(_listings(spark, folder))
