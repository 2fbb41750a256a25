import tempfile

import pytest
from pyspark.sql import types as T

from spark_tabular.plans.recipes import BASELINE, COMPACT, FULL, IncompleteFeaturesError, Preparation
from spark_tabular.sources.csv import read_table, write_table


def test_csv_round_trip_keeps_awkward_cells(spark):
    # Made-up cells: embedded quotes and commas, a line break, edge blanks, null tokens.
    rows = [(1, '["x, y", "z"]', "line one\nline two", "  padded  ", "N/A", 1.5),
            (2, "", "None", "plain", None, float("nan"))]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()),
                           T.StructField("b", T.StringType()), T.StructField("c", T.StringType()),
                           T.StructField("d", T.StringType()), T.StructField("x", T.DoubleType())])
    path = tempfile.mkdtemp() + "/t"
    write_table(spark.createDataFrame(rows, schema), path)
    back = {r["id"]: r for r in read_table(spark, path, schema).collect()}
    assert back[1]["a"] == '["x, y", "z"]' and back[1]["b"] == "line one\nline two"
    assert back[1]["c"] == "  padded  " and back[1]["d"] is None and back[1]["x"] == 1.5
    assert back[2]["a"] is None and back[2]["b"] is None and back[2]["x"] is None


def test_recipe_feature_counts(spark, sf_small):
    listings = spark.read.parquet(f"{sf_small}/listings.parquet")
    full = Preparation(FULL).fit(listings)
    compact = Preparation(COMPACT).fit(listings)
    assert len(full.features) == 47 and len(compact.features) == 29
    x = full.transform(listings)
    assert x.count() == listings.count()
    assert x.where(" OR ".join(f"`{c}` IS NULL" for c in full.features)).count() == 0


def test_baseline_refuses_incomplete_features(spark, sf_small):
    listings = spark.read.parquet(f"{sf_small}/listings.parquet")
    with pytest.raises(IncompleteFeaturesError) as err:
        Preparation(BASELINE).fit(listings)
    assert "calculated_host_listings_count" in err.value.columns
