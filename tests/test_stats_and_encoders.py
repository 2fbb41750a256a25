import numpy as np
import pytest

from spark_tabular.operators.encode import detect_flags, first_tokens, multi_hot_exprs, one_hot_categories, one_hot_exprs
from spark_tabular.operators.impute import fill_median, fill_mode
from spark_tabular.operators.outliers import find_outliers, replace_outliers
from spark_tabular.operators.scale import min_max_scale, standardize
from spark_tabular.operators.stats import exact_medians, missing_profile, modes


def test_median_fill_averages_middle_pair(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "id int, x double")
    out = {r["id"]: r["x"] for r in fill_median(df, ["x"]).collect()}
    assert out[5] == 2.5 and out[4] == 10.0


@pytest.mark.parametrize("n,distinct", [(1, 1), (2, 2), (501, 7), (1000, 1000), (999, 3)])
def test_exact_medians_match_numpy(spark, n, distinct):
    rng = np.random.default_rng(n)
    x = rng.integers(0, distinct, n).astype(float) + rng.random(n) * (distinct > 100)
    y = np.where(rng.random(n) < 0.2, np.nan, rng.normal(size=n))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double").repartition(3)
    got = exact_medians(df, ["x", "y"], accuracy=100, max_bracket=20)
    assert got["x"] == pytest.approx(float(np.median(x)))
    ys = y[~np.isnan(y)]
    assert (got["y"] is None) if len(ys) == 0 else got["y"] == pytest.approx(float(np.median(ys)))


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("t",), ("f",), (None,), (None,)], "a string")
    assert modes(df, ["a"])["a"] == "f"
    filled = [r["a"] for r in fill_mode(df, ["a"]).collect()]
    assert sorted(filled) == ["f", "f", "f", "t"]


def test_scaling(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, None)], "a double, b double")
    mm = min_max_scale(df, ["a", "b"]).collect()
    assert [r["a"] for r in mm] == [0.0, 0.5, 1.0, None] and [r["b"] for r in mm] == [0.0, 0.0, 0.0, None]
    st = standardize(df, ["a", "b"]).collect()
    assert [round(r["a"], 6) if r["a"] is not None else None for r in st] == [-1.224745, 0.0, 1.224745, None]
    assert [r["b"] for r in st][:3] == [0.0, 0.0, 0.0]


def test_outliers(spark):
    df = spark.createDataFrame([(i, 0.0) for i in range(19)] + [(19, 100.0)], "id int, x double")
    found = find_outliers(df, ["x"], "id").collect()
    assert len(found) == 1 and found[0]["id"] == 19 and round(found[0]["upper"], 2) == 72.08
    replaced = {r["id"]: r["x"] for r in replace_outliers(df, ["x"], keep=["id"]).collect()}
    assert replaced[19] == 0.0
    small = spark.createDataFrame([(i, 0.0) for i in range(9)] + [(9, 100.0)], "id int, x double")
    assert find_outliers(small, ["x"], "id").count() == 0


def test_flags_one_hot_tokens(spark):
    df = spark.createDataFrame(
        [(1, "t", "t", "t", "b", "['p']"), (2, "f", "t", "f", "a", "[]"), (3, "t", "t", None, None,
                                                                            "['e', 'p', 'w', 'z']")],
        "id int, f1 string, f2 string, f3 string, room string, v string")
    assert detect_flags(df, ["f1", "f2", "f3"]) == ["f1"]
    assert detect_flags(df, ["f3"], {"f3": "t"}) == ["f3"]
    cats = one_hot_categories(df, "room")
    rows = df.select("id", *one_hot_exprs("room", cats)).orderBy("id").collect()
    assert [(r["room_a"], r["room_b"]) for r in rows] == [(0, 1), (1, 0), (0, 0)]
    assert first_tokens(df, "v", ["id"], 3) == ["p", "e", "w"]
    hot = spark.createDataFrame([("['work_email']",)], "v string")
    sub = hot.select(*multi_hot_exprs("v", ["email"], "h_", "substring")).first()[0]
    elem = hot.select(*multi_hot_exprs("v", ["email"], "h_", "element")).first()[0]
    assert (sub, elem) == (1, 0)


def test_missing_profile_counts(spark):
    df = spark.createDataFrame([(1.0, " "), (float("nan"), None), (None, " x")], "a double, s string")
    got = {r["column"]: (r["nulls"], r["nans"], r["blanks"]) for r in missing_profile(df, "t").collect()}
    assert got == {"a": (1, 1, 0), "s": (1, 0, 1)}
