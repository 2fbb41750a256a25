import pytest
from pyspark.sql import functions as F

from spark_tabular.functions import (
    age_in_days,
    bathroom_score,
    classify,
    clip,
    list_elements,
    list_length,
    parse_percent,
    response_time_score,
    room_type_score,
)


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")


def apply(spark, values, expr, kind="string"):
    rows = one_col(spark, values, kind).select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()
    return [r["r"] for r in rows]


def test_parse_percent(spark):
    assert apply(spark, ["95%", "7%%", "junk", None, "  80%", "N/A", ""], parse_percent) == \
        [95.0, 7.0, None, None, 80.0, None, None]


def test_response_time_score(spark):
    vals = ["within an hour", "a few days or more", "soon", "  ", None, " within an hour", "N/A"]
    assert apply(spark, vals, response_time_score) == [4.0, 1.0, 2.5, 2.5, 2.5, 2.5, 2.5]


def test_room_type_score(spark):
    assert apply(spark, ["Entire home/apt", "Hotel room", "Tent", " ", None], room_type_score) == \
        [3.0, 2.0, 2.0, 0.5, 0.5]


def test_bathroom_score(spark):
    vals = ["1 bath", "1.5 shared baths", "1 private bath", "2 baths", "Half-bath",
            "2 Private baths", "2 shared private", "\t", None, "Shared half-bath"]
    assert apply(spark, vals, bathroom_score) == [1.5, 1.5, 2.0, 3.0, 0.0, 3.0, 2.0, 1.5, 1.5, 0.0]


def test_age_in_days(spark):
    vals = ["2023-05-01", "2023-06-01", "2023-06-02", "junk", "2023-02-30", None]

    def expr(c):
        return age_in_days(c, "2023-06-01 12:00:00", 0.5)

    assert apply(spark, vals, expr) == [31.0, 0.0, -1.0, 0.5, 0.5, 0.5]


def test_list_length_and_elements(spark):
    # Made-up list cells: quoting styles, commas and escaped quotes inside elements.
    vals = ["[]", "['a', 'b']", '["a, b"]', None, "None", '["Soap \\"x\\"", "TV"]', "['a',]", "[1, 2]"]
    assert apply(spark, vals, list_length) == [0, 2, 1, 0, None, 2, 1, None]
    assert apply(spark, vals, list_elements) == \
        [[], ["a", "b"], ["a, b"], None, None, ['Soap "x"', "TV"], ["a"], None]


def test_clip_keeps_null_and_classify(spark):
    assert apply(spark, [-600.0, 3.0, None, 700.0], lambda c: clip(c, -500, 500), "double") == \
        [-500.0, 3.0, None, 500.0]
    assert apply(spark, [0.5, 0.51, None], classify, "double") == [0, 1, None]


@pytest.mark.parametrize("text", ["['email', 'phone']", '["x"]'])
def test_list_parsing_stays_native(spark, text):
    plan = one_col(spark, [text]).select(list_length("v"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_list_length_with_escaped_quotes(spark):
    # Made-up list cells, the last one without an end.
    vals = ['["a\\"b", "c"]', '["a\\\\", "b"]', '["a\\\\\\"", "b", "\\\\\\\\"]', '["it\'s", "a\\"b"]', "['\"', 'b\\'']", '["a", ]', '["a\\"]']
    assert apply(spark, vals, list_length) == [2, 2, 3, 2, 2, 1, None]
