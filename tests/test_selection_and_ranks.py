"""Medians, ROC areas, design blocks and dictionaries against plain versions, with ties and odd rows."""

import numpy as np
import pytest

from spark_tabular.functions.columns import list_elements
from spark_tabular.operators.dictionary import CategoryDictionary
from spark_tabular.operators.encode import one_hot_categories
from spark_tabular.operators.linalg import PCAModel
from spark_tabular.operators.lookup import with_values
from spark_tabular.operators.metrics import grouped_auc
from spark_tabular.operators.models import DesignBlocks, LogisticGD, LogisticNewton
from spark_tabular.operators.stats import exact_medians, moments


def numbers(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "a double")


def test_medians_need_no_whole_column(spark):
    """Coarse sketches and small limits force ranges to be narrowed over several passes."""
    rng = np.random.default_rng(9)
    for ties, spread in ((0, 900), (1500, 0), (700, 701)):
        values = np.concatenate([rng.integers(0, 4, ties), rng.normal(2, 1, spread)])
        df = numbers(spark, [*values, None, float("nan")]).repartition(5)
        for accuracy, bracket in ((20, 0), (50, 5), (10000, 10000)):
            assert exact_medians(df, ["a"], accuracy, bracket)["a"] == np.median(values)


@pytest.mark.parametrize(("values", "median"), [
    ([], None), ([None, float("nan")], None), ([7], 7), ([1, 2], 1.5), ([1, 1, 5, 9], 3), ([float("-inf"), 4, float("inf")], 4)])
def test_medians_of_few_values(spark, values, median):
    assert exact_medians(numbers(spark, values), ["a"]) == {"a": median}


def test_moments_merge_over_tasks(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(1e6, 2, (700, 3))
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 2] = 0.1
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double").repartition(6)
    found = moments(df.selectExpr("nullif(a, double('nan')) a", "b", "c", "cast(null as double) d"), list("abcd"))
    for i, c in enumerate("ab"):
        assert found[c]["n"] == np.isfinite(x[:, i]).sum() and found[c]["max"] == np.nanmax(x[:, i])
        assert found[c]["mean"] == pytest.approx(np.nanmean(x[:, i]), rel=1e-14)
        assert found[c]["std"] == pytest.approx(np.nanstd(x[:, i], ddof=1), rel=1e-9)
    assert found["c"]["mean"] == 0.1 and found["c"]["std_pop"] == 0.0
    assert found["d"] == {"n": 0, "mean": None, "std": None, "std_pop": None, "min": None, "max": None}


def test_areas_of_all_groups_from_one_sort(spark):
    """Many more tasks than groups: ties and groups reach over the borders between tasks."""
    rng = np.random.default_rng(0)
    group, score = rng.integers(0, 5, 4000), np.round(rng.random(4000), 2)
    label = (rng.random(4000) < score).astype(int)
    label[group == 3] = 1
    odd = [(1, float("nan"), 1), (2, None, 0), (None, 0.5, 1), (1, 0.5, None)]
    df = spark.createDataFrame([*zip(group.tolist(), score.tolist(), label.tolist(), strict=True), *odd], "g int, p double, y int")
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "31")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    found = grouped_auc(df, "y", "p", "g")
    for name, value in before.items():
        spark.conf.set(name, value)
    assert [r["group"] for r in found] == [0, 1, 2, 3, 4]
    for r in found:
        mine = group == r["group"]
        for name, s in (("auc", score[mine]), ("auc_hard", (score[mine] > 0.5).astype(float))):
            pos, neg = s[label[mine] == 1], s[label[mine] == 0]
            difference = pos[:, None] - neg[None]
            expected = float(((difference > 0) + 0.5 * (difference == 0)).mean()) if len(neg) else None
            assert r[name] == (None if expected is None else pytest.approx(expected, abs=1e-12))
        assert r["n"] == mine.sum()


def test_one_block_and_many_give_the_same_descent(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 2))
    y = (x[:, 0] > rng.normal(size=500)).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y, strict=True)], "a double, b double, y double").repartition(7)
    found = []
    for size in (1 << 20, 4096):
        blocks = DesignBlocks(df, ["a", "b"], "y", block_bytes=size)
        assert blocks.n == 500 and (blocks.count == 1) == (size > 4096)
        found.append(LogisticGD(0.5, 12).fit_blocks(blocks)[0])
        blocks.release()
    assert np.allclose(found[0].weights, found[1].weights, atol=1e-12) and found[0].intercept == pytest.approx(found[1].intercept, abs=1e-12)


@pytest.mark.parametrize(("rate", "steps", "passes"), [(0.1, 1000, 12), (8.0, 30, 60)])
def test_descent_needs_few_passes(spark, monkeypatch, rate, steps, passes):
    """Many steps share a pass; a rate too large for the data still gives the iterates of single steps."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 2)) @ [[1.0, 0.6], [0.0, 0.8]]
    y = (x[:, 0] > rng.normal(size=600)).astype(float)
    design, weights = np.column_stack([x, np.ones(600)]), np.zeros(3)
    for _ in range(steps):
        weights = weights - rate * design.T @ (1 / (1 + np.exp(-design @ weights)) - y) / 600

    taken = []
    reduce = DesignBlocks.reduce
    monkeypatch.setattr(DesignBlocks, "reduce", lambda self, fn: taken.append(1) or reduce(self, fn))
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y, strict=True)], "a double, b double, y double").repartition(3)
    blocks = DesignBlocks(df, ["a", "b"], "y", block_bytes=4096)
    model = LogisticGD(rate, steps).fit_blocks(blocks)[0]
    blocks.release()
    assert blocks.count > 1 and len(taken) <= passes
    assert np.allclose([*model.weights, model.intercept], weights, atol=1e-9)


def test_line_search_converges_where_full_steps_diverge(spark):
    x = [[1, 2], [-3, -4], [-2, -1], [-7, -4], [0, 2], [0, 9], [-4, 8], [0, 1], [-211, -1], [2, 4]]
    y = [1, 0, 0, 0, 0, 1, 1, 1, 0, 1]
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y, strict=True)], "a double, b double, y double")
    design, target = np.column_stack([x, np.ones(10)]), np.array(y)

    theta = np.zeros(3)
    for _ in range(30):  # full Newton steps run away
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -500, 500)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design
        if not np.abs(theta).max() < 1e6 or np.linalg.matrix_rank(hessian) < 3:
            break
        theta = theta - np.linalg.solve(hessian, design.T @ (p - target))
    else:
        pytest.fail("full steps were expected to diverge")

    model = LogisticNewton(C=None).fit(df, ["a", "b"], "y")
    p = 1 / (1 + np.exp(-design @ [*model.weights, model.intercept]))
    assert np.abs(design.T @ (p - target)).max() < 1e-8


def test_logistic_errors_tell_the_cause(spark):
    rows = [(float(i), 2.0 * i, float(i > 3), float(i % 2)) for i in range(8)]
    df = spark.createDataFrame(rows, "a double, b double, separable double, mixed double")
    with pytest.raises(ArithmeticError, match="separable"):
        LogisticNewton(C=None).fit(df, ["a"], "separable")
    with pytest.raises(ArithmeticError, match="collinear"):
        LogisticNewton(C=None).fit(df, ["a", "b"], "mixed")


def test_projection_in_blocks(spark):
    model = PCAModel(["a", "b", "c"], [1.0, 2.0, 3.0], [2.0, 1.0, 0.0], [1.5, 0.5], [[0.6, 0.8], [0.8, -0.6], [0.0, 0.0]])
    df = spark.createDataFrame([(1, "x", 3.0, 4.0, None), (2, None, None, 1.0, 5.0)], "id int, name string, a double, b double, c double")
    rows = model.transform(df, keep=["name", "id"]).orderBy("id").collect()
    assert rows[0][:2] == ("x", 1) and rows[0][2:] == (pytest.approx(0.6 + 1.6), pytest.approx(0.8 - 1.2))
    assert tuple(rows[1]) == (None, 2, None, None)


def test_dictionary_of_free_text(spark):
    texts = [None, "", "b", "B", "é", "b", *(f"text {i}" for i in range(1500))]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string").repartition(4)
    dictionary = CategoryDictionary.fit(df, "t")
    order = {t: i for i, t in enumerate(sorted({t for t in texts if t is not None}))}
    assert dictionary.size == len(order)
    more = df.union(spark.createDataFrame([(-1, "unknown")], df.schema))
    coded = {r["id"]: (r["t_index"], r["t_rows"]) for r in dictionary.encode(more, "t").collect()}
    assert coded == {-1: (None, 0)} | {i: (order.get(t), texts.count(t) if t is not None else 0) for i, t in enumerate(texts)}
    vectors = {r["id"]: r["v"] for r in dictionary.indicators(more, "t", "v").collect()}
    assert all(v.size == len(order) for v in vectors.values())
    assert vectors[-1].numNonzeros() == vectors[0].numNonzeros() == 0 and vectors[4].indices.tolist() == [order["é"]]
    with pytest.raises(ValueError, match="CategoryDictionary"):
        one_hot_categories(df, "t", most=1000)


def test_escapes_in_list_elements(spark):
    r"""Texts that are made up to hold every kind of escape."""
    cases = {
        r"['a\nb', 'café', 'it\'s']": ["a\nb", "café", "it's"],
        r'["😀 x", "\U0001F600", "\x41\101", "\\n", "a\/b"]': ["😀 x", "😀", "AA", r"\n", "a/b"],
        r"['\d', '\ud83d', '\u12', 'end\\']": [r"\d", r"\ud83d", r"\u12", "end\\"],
        "['no escape', '']": ["no escape", ""],
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert [r[0] for r in df.select(list_elements("t")).collect()] == list(cases.values())


def test_values_of_hot_and_rare_keys(spark):
    rows = spark.range(5000).selectExpr("id", "case id % 3 when 0 then null when 1 then 'hot' else cast(id as string) end as k")
    values = rows.groupBy("k").agg({"*": "count", "id": "min"}).toDF("k", "n", "first")
    found = {r["id"]: r["first"] for r in with_values(rows, "k", values, "n").collect()}
    assert found == {i: i if i % 3 == 2 else i % 3 for i in range(5000)}
