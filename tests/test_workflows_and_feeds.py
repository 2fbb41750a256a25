"""Workflows against small NumPy versions, constant columns, and feeds whose scrapes arrive late or in parts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_tabular.operators.encode import one_hot_categories
from spark_tabular.operators.linalg import correlation_matrix, f_scores, fit_pca, select_k_best
from spark_tabular.plans.recipes import BASELINE_FILLED, COMPACT, PreparedModel, Preparation
from spark_tabular.plans.workflows import compare_preparations, complete_case_regression, holdout_auc, prepare_scoring, train_and_score
from spark_tabular.sources.tables import read_parquet_table
from spark_tabular.streaming.feed import read_feed
from spark_tabular.streaming.jobs import dedupe_scrapes, score_scrapes, stream_dedupe_scrapes, validate_scrapes


@pytest.mark.parametrize("value", [0.1, 4.87, 5.0])
def test_constant_columns_have_no_relation(spark, value):
    df = spark.createDataFrame([(value, float(i), i % 2) for i in range(10)], "same double, x double, y int")
    corr = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(df, ["same", "x"]).collect()}
    assert corr == {("same", "same"): 0.0, ("same", "x"): 0.0, ("x", "same"): 0.0, ("x", "x"): 1.0}
    assert fit_pca(df, ["same", "x"], 2).scales[0] == 0.0
    assert {r.column: r.f_score for r in f_scores(df, ["same", "x"], "y").collect()}["same"] is None


def test_centred_components_match_numpy(spark):
    x = np.random.default_rng(1).normal(size=(60, 3)) * [1, 5, 2]
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    assert fit_pca(df, ["a", "b", "c"], 3, scale=False).eigenvalues == pytest.approx(sorted(np.linalg.eigvalsh(np.cov(x.T)), reverse=True))


def test_best_components_keep_their_order():
    assert select_k_best([1.0, None, 9.0, 3.0, 3.0], 3) == [2, 3, 4]


def test_many_categories(spark):
    df = spark.range(1500).select(F.col("id").cast("string").alias("kind"))
    assert len(one_hot_categories(df, "kind")) == 1500


def _numpy_scores(train, score, steps):
    label, x = np.array([r[-1] for r in train], float), np.array([r[1:-1] for r in train], float)
    w, b = np.zeros(x.shape[1]), 0.0
    for _ in range(steps):
        e = 1 / (1 + np.exp(-(x @ w + b))) - label
        w, b = w - 0.1 * x.T @ e / len(x), b - 0.1 * e.mean()
    return {r[0]: 1 / (1 + np.exp(-(np.array(r[1:], float) @ w + b))) for r in score}


@pytest.mark.parametrize("refit", [True, False])
def test_train_and_score_matches_numpy(spark, sf_small, refit):
    train, new = read_parquet_table(spark, sf_small, "listings"), read_parquet_table(spark, sf_small, "new_listings")
    prep = Preparation(COMPACT).fit(train)
    own = Preparation(COMPACT).fit(new, like=prep) if refit else prep
    rows = prep.transform(train, keep=["id", "expensive"]).select("id", *prep.features, "expensive").collect()
    want = _numpy_scores(rows, own.transform(new, keep=["id"]).select("id", *prep.features).collect(), 4)
    found = {r.id: r.expensive for r in train_and_score(train, new, COMPACT, refit, steps=4).collect()}
    assert found == pytest.approx(want)


def test_rows_of_one_row_group_are_prepared_by_several_tasks(spark, sf_small):
    train = read_parquet_table(spark, sf_small, "listings")
    assert len(train.inputFiles()) == 1
    features = Preparation(COMPACT).fit_transform(train)[1]
    assert len(features.inputFiles()) > 1 and features.count() == train.count()


def test_rows_of_one_row_group_are_scored_by_several_tasks(spark, sf_small):
    train, new = read_parquet_table(spark, sf_small, "listings"), read_parquet_table(spark, sf_small, "new_listings")
    scored = prepare_scoring(Preparation(COMPACT).fit(train), new, refit=False)
    assert len(new.inputFiles()) == 1
    assert scored.select(F.spark_partition_id()).distinct().count() > 1 and scored.count() == new.count()


def test_training_reads_its_table_once(spark, sf_small):
    train, score = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("listings", "new_listings"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    train_and_score(train.mapInArrow(counted, train.schema), score, steps=2).collect()
    assert read.value == train.count()


def test_baseline_components_are_stored(spark, sf_small, tmp_path):
    train, new = read_parquet_table(spark, sf_small, "listings"), read_parquet_table(spark, sf_small, "new_listings")
    scored = train_and_score(train, new, BASELINE_FILLED, steps=3, k_pca=5, store=str(tmp_path))
    assert scored.where("expensive between 0 and 1").count() == new.select("id").distinct().count()
    assert spark.read.parquet(f"{tmp_path}/loadings").select("component").distinct().count() == 5


def test_recipe_options_survive_storage(spark, sf_small):
    model = Preparation(COMPACT).fit(read_parquet_table(spark, sf_small, "listings"))
    assert PreparedModel.from_json(model.to_json()) == model


def test_holdout_covers_all_listings(spark, sf_small):
    df = read_parquet_table(spark, sf_small, "listings")
    row = holdout_auc(df, COMPACT, steps=3).first()
    assert row.n_train + row.n_test == df.select("id").distinct().count() and 0 <= row.auc <= 1


def test_preparations_compete_on_one_holdout(spark, sf_small):
    df = read_parquet_table(spark, sf_small, "listings")
    forms = {"compact": {"recipe": COMPACT, "steps": 3}, "again": {"recipe": COMPACT, "steps": 3}, "untrained": {"recipe": COMPACT, "steps": 0},
             "components": {"recipe": BASELINE_FILLED, "steps": 3, "k_pca": 2}}
    found = {r.preparation: r for r in compare_preparations(df, forms).collect()}
    assert list(found) == list(forms)
    assert found["compact"].auc == pytest.approx(holdout_auc(df, COMPACT, steps=3).first().auc)
    assert found["untrained"].auc == 0.5 and found["again"].rank == found["compact"].rank
    for row in found.values():
        assert row.rank == 1 + sum(other.auc > row.auc for other in found.values())
    cheap = df.withColumn("expensive", F.when(F.col("id") == df.agg(F.min("id")).first()[0], F.col("expensive")).otherwise(F.lit(0)).cast(df.schema["expensive"].dataType))
    assert {(r.auc, r["rank"]) for r in compare_preparations(cheap, {"compact": forms["compact"]}).collect()} == {(None, None)}


def test_complete_case_weights_match_numpy(spark):
    x = np.random.default_rng(2).normal(size=(50, 2))
    y = x @ [2.0, -1.0] + 3
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y, strict=True)] + [(None, 1.0, 1.0)], "a double, b double, y double")
    found = [r.ols_weight for r in complete_case_regression(df, ["a", "b"], "y", steps=5).collect()]
    assert found == pytest.approx([2.0, -1.0, 3.0])


@pytest.fixture(scope="module")
def shuffled_feed(spark, data_dir, tmp_path_factory):
    """The scrape feed as a folder of parts in which first deliveries arrive days late."""
    folder = str(tmp_path_factory.mktemp("feed"))
    scrapes = spark.read.parquet(f"{data_dir}/sf0.001/listing_scrapes.parquet")
    scrapes.repartition(4, F.xxhash64("scrape_id", "ingested_at")).write.parquet(f"{folder}/listing_scrapes.parquet")
    return folder, scrapes


def test_late_scrapes_are_all_kept(spark, shuffled_feed):
    folder, scrapes = shuffled_feed
    assert stream_dedupe_scrapes(spark, folder).count() == scrapes.select("scrape_id").distinct().count()


def test_streams_resume_in_their_folder(spark, shuffled_feed, sf_small, tmp_path):
    _, scrapes = shuffled_feed
    landing, half = str(tmp_path / "landing"), F.col("scrape_id") % 2 == 0

    def feed():
        return read_feed(spark, landing, scrapes.schema, files_per_batch=1)

    scrapes.where(half).coalesce(1).write.mode("append").parquet(landing)
    first = [dedupe_scrapes(spark, feed(), str(tmp_path / "a")).count(), score_scrapes(spark, sf_small, feed(), str(tmp_path / "b"), steps=2).count()]
    validate_scrapes(spark, feed(), str(tmp_path / "c"))
    scrapes.coalesce(1).write.mode("append").parquet(landing)
    second = [dedupe_scrapes(spark, feed(), str(tmp_path / "a")).count(), score_scrapes(spark, sf_small, feed(), str(tmp_path / "b"), steps=2).count()]
    assert first == [scrapes.where(half).select("scrape_id").distinct().count()] * 2
    assert second == [scrapes.select("scrape_id").distinct().count()] * 2
    bad = validate_scrapes(spark, feed(), str(tmp_path / "c"))
    assert bad.count() == bad.distinct().count() > 0
