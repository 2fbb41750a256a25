"""Stored models, the features they are made from, and the jobs that serve them, against plain pandas versions."""

import ast
import re
from hashlib import md5

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from spark_tabular.plans import listings as L
from spark_tabular.plans import serving
from spark_tabular.plans.recipes import BASELINE_FILLED, COMPACT, FULL, Preparation
from spark_tabular.plans.stages import DescentClassifier, ListingPreparation
from spark_tabular.plans.workflows import compare_models, cross_validate, prepare_scoring, train_and_score
from spark_tabular.sources.tables import read_parquet_table

STEPS = 6


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return {t: read_parquet_table(spark, sf_small, t) for t in ("listings", "new_listings", "listing_scrapes")}


@pytest.fixture(scope="module")
def stored(tables, tmp_path_factory):
    return serving.publish(tables["listings"], str(tmp_path_factory.mktemp("model") / "stored"), steps=STEPS)


def tokens(text):
    return ast.literal_eval(text) if text and text.startswith("[") else []


def bathrooms(text):
    if not text or not text.strip():
        return 1.5
    number = re.search(r"[0-9]+(\.[0-9]+)?", text)
    return float(number[0] if number else 0) * (1.0 if "shared" in text else 2.0 if "private" in text else 1.5)


def percent(text):
    number = (text or "").rstrip("%").strip()
    return float(number) if re.fullmatch(r"[0-9]+(\.[0-9]*)?", number) else np.nan


def plain_features(rows):
    """The full preparation's features by name, standardized."""
    out = {}
    for c in ("host_response_rate", "host_acceptance_rate"):
        x = rows[c].map(percent)
        out[c] = x.fillna(x.median())
    for c in L.MEDIAN_FILL:
        out[c] = rows[c].astype(float).fillna(rows[c].astype(float).median())
    for c, value in L.CONSTANT_FILL.items():
        if c != "host_identity_verified":
            out[c] = rows[c].astype(float).fillna(value)
    for c in ("host_is_superhost", "host_has_profile_pic", "instant_bookable", "host_identity_verified"):
        fill = "f" if c == "host_identity_verified" else sorted(rows[c].mode())[0]
        out[c] = rows[c].fillna(fill).map({"t": 1.0, "f": 0.0})
    born = pd.to_datetime(rows["host_since"], errors="coerce", format="%Y-%m-%d")
    out["host_since"] = (pd.Timestamp("2024-01-01") - born).dt.days.fillna(0.5)
    out["amenities"] = rows["amenities"].map(lambda t: float(len(ast.literal_eval(t))) if t else 0.0)
    speeds = {"within an hour": 4.0, "within a few hours": 3.0, "within a day": 2.0, "a few days or more": 1.0}
    out["host_response_time_score"] = rows["host_response_time"].map(lambda t: speeds.get(t, 2.5))
    out["bathrooms_text_score"] = rows["bathrooms_text"].map(bathrooms)
    met = list(dict.fromkeys(t for text in rows.sort_values("id")["host_verifications"] for t in tokens(text)))
    for t in met[:3]:
        out[f"host_verification_{t}"] = rows["host_verifications"].map(lambda text, t=t: float(t in (text or "")))
    x = pd.DataFrame(out)
    return ((x - x.mean()) / x.std(ddof=0).replace(0, np.inf)).assign(id=rows["id"])


def as_pandas(df):
    return df.toPandas().replace({None: np.nan}).pipe(lambda p: p.astype({c: object for c in p if p[c].dtype == object})).where(lambda p: p.notna(), None)


def test_features_match_plain_pandas(tables):
    rows = tables["listings"]
    prepared = Preparation(FULL).fit(rows)
    found = prepared.transform(rows).toPandas().drop_duplicates("id").set_index("id")
    expected = plain_features(as_pandas(rows)).drop_duplicates("id").set_index("id").loc[found.index]
    assert set(prepared.features) == set(expected.columns)
    assert np.allclose(found[prepared.features], expected[prepared.features].astype(float), atol=1e-9)
    compact = Preparation(COMPACT).fit(rows)
    small = compact.transform(rows).toPandas().drop_duplicates("id").set_index("id").loc[found.index]
    shared = [c for c in compact.features if c in expected.columns]
    assert len(shared) == 29 and np.allclose(small[shared], expected[shared].astype(float), atol=1e-9)


@pytest.mark.parametrize("recipe", ["full", "baseline_filled"])
def test_reloaded_pipeline_gives_the_same_features(tables, tmp_path, recipe):
    unfitted = Pipeline(stages=[ListingPreparation(recipe=recipe), DescentClassifier(steps=2)])
    unfitted.write().save(f"{tmp_path}/unfitted")
    fitted = Pipeline.load(f"{tmp_path}/unfitted").fit(tables["listings"])
    fitted.write().save(f"{tmp_path}/fitted")
    loaded = PipelineModel.load(f"{tmp_path}/fitted")
    new = tables["new_listings"]
    before, after = ({r["id"]: (r["features"].toArray().tolist(), r["probability"]) for r in m.transform(new).collect()} for m in (fitted, loaded))
    assert before == after and len(after) > 40
    assert loaded.transform(new).columns == [*new.columns, "features", "probability"]


def test_stored_model_scores_like_the_workflow(tables, stored):
    new = tables["new_listings"]
    expected = {r["id"]: r["expensive"] for r in train_and_score(tables["listings"], new, FULL, refit=False, steps=STEPS).collect()}
    assert {r["id"]: r["probability"] for r in stored.transform(new).collect()} == pytest.approx(expected, abs=1e-12)
    parts = serving.explain_scores(stored, new).toPandas()
    assert len(parts) == 48 * len(expected)
    odds = parts.groupby("id")["contribution"].sum()
    assert (1 / (1 + np.exp(-odds))).to_dict() == pytest.approx(expected, abs=1e-12)


def test_description_suffices_to_score(tables, stored):
    told = serving.describe_model(stored, tables["listings"]).toPandas().set_index("feature")
    prepared = stored.stages[0].prepared
    one = prepared.unscaled(tables["new_listings"].orderBy("id").limit(1)).first().asDict()
    youngest, oldest = prepared.host_age_bounds
    one["host_since"] = youngest + one["host_since"] * (oldest - youngest)  # told in days
    features = told.drop("intercept")
    z = told.weight["intercept"] + sum(f.weight * (float(one[name]) - f["mean"]) / f.deviation for name, f in features.iterrows() if f.deviation)
    scored = stored.transform(tables["new_listings"].where(F.col("id") == one["id"])).first()
    assert 1 / (1 + np.exp(-z)) == pytest.approx(scored["probability"], abs=1e-9)
    assert told.fill["host_since"] == 0.5 and told.fill["bathrooms_text_score"] == 1.5 and told.fill["beds"] == 0.0


def test_versions_follow_the_feed(spark, tables, stored):
    snapshots = [tables["listings"], tables["new_listings"]]
    feed = tables["listing_scrapes"]
    late = feed.unionByName(feed.limit(40)).repartition(5)  # copies, in any order
    versions = serving.score_versions(stored, snapshots, late)
    rows = versions.toPandas().sort_values(["listing_id", "scraped_at", "scrape_id"], na_position="first")
    current = serving.latest_scores(versions).toPandas().set_index("listing_id")
    last = rows.groupby("listing_id").tail(1).set_index("listing_id")
    assert current["expensive"].to_dict() == last["expensive"].to_dict()
    assert ((current["expensive"] > 0.5) == (current["band"] == 1)).all()
    rows["band"], rows["before"] = (rows["expensive"] > 0.5).astype(int), rows.groupby("listing_id")["expensive"].shift()
    flips = rows[rows["before"].notna() & (rows["band"] != (rows["before"] > 0.5))]
    found = serving.band_changes(versions).toPandas().set_index("scrape_id")
    assert found["band"].to_dict() == flips.set_index("scrape_id")["band"].to_dict() and len(found)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        months = {r["month"]: r["scrapes"] for r in serving.monthly_drift(serving.score_feed(stored, late), tables["listings"]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    scraped = rows.dropna(subset="scrape_id")["scraped_at"].dt.strftime("%Y-%m").value_counts()
    assert months == scraped.to_dict()


def test_scoring_table_decides_its_own_tokens(tables):
    """The last listings have a made-up verification kind of their own."""
    train = Preparation(FULL).fit(tables["listings"])
    other = tables["new_listings"].withColumn("host_verifications", F.lit("['pigeon']"))
    with pytest.raises(KeyError, match="host_verification_"):
        prepare_scoring(train, other, refit=True)
    aligned = prepare_scoring(train, other, refit=True, align=True)
    assert aligned.columns == ["id", *train.features]


def test_missing_flag_counts_as_no(tables):
    """instant_bookable is complete in training and missing in some rows to score."""
    listings = tables["listings"].fillna("f", subset=["instant_bookable"])
    new = tables["new_listings"]
    gaps = new.withColumn("instant_bookable", F.when(F.col("id") % 3 > 0, F.col("instant_bookable")))
    filled = gaps.fillna("f", subset=["instant_bookable"])
    scores = [{r["id"]: r["expensive"] for r in train_and_score(listings, t, BASELINE_FILLED, steps=2).collect()} for t in (gaps, filled)]
    assert scores[0] == pytest.approx(scores[1]) and None not in scores[0].values()


def test_cross_validation_matches_numpy(tables):
    rows = tables["listings"]
    found = cross_validate(rows, COMPACT, k_pca=6, k_best=3, folds=4, steps=5).toPandas()
    prepared = Preparation(COMPACT).fit(rows)
    table = prepared.transform(rows).toPandas()
    x, y = table[prepared.features].to_numpy(float), table[L.LABEL].to_numpy(float)
    values, directions = np.linalg.eigh(np.corrcoef(x, rowvar=False))
    scaled = (x - x.mean(0)) / x.std(0, ddof=1)
    components = scaled @ directions[:, np.argsort(-values)[:6]]
    best = np.argsort([-np.corrcoef(c, y)[0, 1] ** 2 for c in components.T])[:3]
    design = components[:, best]
    fold = np.array([int(md5(f"{i}:2023".encode()).hexdigest()[:8], 16) % 4 for i in table["id"]])
    for r in found.itertuples():
        train, test = fold != r.fold, fold == r.fold
        w, b = np.zeros(3), 0.0
        for _ in range(5):
            e = 1 / (1 + np.exp(-(design[train] @ w + b))) - y[train]
            w, b = w - 0.1 * design[train].T @ e / train.sum(), b - 0.1 * e.mean()
        score = design[test] @ w + b
        gap = score[y[test] == 1][:, None] - score[y[test] == 0]
        assert r.n == test.sum() and r.auc == pytest.approx(((gap > 1e-12) + 0.5 * (np.abs(gap) <= 1e-12)).mean(), abs=1e-9)


def test_model_comparison_matches_numpy(tables):
    found = {(r["model"], r["metric"]): r["value"] for r in compare_models(tables["listings"], COMPACT, steps=20).collect()}
    assert found["own_vs_mllib", "all_close"] == 1.0
    prepared = Preparation(COMPACT).fit(tables["listings"])
    table = prepared.transform(tables["listings"]).toPandas()
    x, y = table[prepared.features].to_numpy(float), table[L.LABEL].to_numpy(float)
    test = np.array([int(md5(f"{i}:42".encode()).hexdigest()[:8], 16) < 0.2 * 2**32 for i in table["id"]])
    w, b, v, a = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0
    for step in range(3000):
        e = x[~test] @ w + b - y[~test]
        w, b = w - 0.01 * x[~test].T @ e / len(e), b - 0.01 * e.mean()
        if step < 20:
            e = 1 / (1 + np.exp(-(x[~test] @ v + a))) - y[~test]
            v, a = v - 0.1 * x[~test].T @ e / len(e), a - 0.1 * e.mean()
    assert found["linear_gd", "test_mse"] == pytest.approx(np.mean((x[test] @ w + b - y[test]) ** 2), abs=1e-9)
    expensive = x[test] @ v + a > 0
    assert found["logistic_gd", "1_recall"] == pytest.approx(expensive[y[test] == 1].mean())


def test_scrapes_of_one_row_group_are_scored_by_several_tasks(tables, stored):
    assert len(tables["listing_scrapes"].inputFiles()) == 1
    assert len(serving.score_feed(stored, tables["listing_scrapes"]).inputFiles()) > 1
    assert len(serving.score_versions(stored, [tables["listings"]], tables["listing_scrapes"].limit(0)).inputFiles()) > 1
