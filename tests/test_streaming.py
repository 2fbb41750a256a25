"""Streaming jobs over a landing folder that receives the feed in several files."""

import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spark_tabular.operators.merge import VersionedTable, latest_per_key, merge_latest
from spark_tabular.operators.metrics import all_close
from spark_tabular.streaming.feed import read_feed
from spark_tabular.streaming.jobs import ORDER, current_listings, dedupe_scrapes


def land(folder, table, parts):
    """Copy the feed's rows, in stored order, into numbered files of a landing folder."""
    n = table.num_rows
    step = -(-n // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def test_current_listings_survive_restart(spark, sf_small):
    feed_table = pq.read_table(f"{sf_small}/listing_scrapes.parquet")
    schema = spark.read.parquet(f"{sf_small}/listing_scrapes.parquet").schema
    landing, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    first, rest = feed_table.slice(0, 400), feed_table.slice(400)
    land(landing, first, 3)
    current_listings(spark, read_feed(spark, landing, schema), root)
    pq.write_table(rest, f"{landing}/part-100.parquet")
    state = current_listings(spark, read_feed(spark, landing, schema), root)
    batch = latest_per_key(spark.read.parquet(f"{sf_small}/listing_scrapes.parquet").select(*state.columns),
                           "listing_id", ORDER)
    others = [c for c in state.columns if c != "listing_id"]
    numeric = [f.name for f in state.schema if f.dataType.typeName() in ("double", "long")]
    r = all_close(batch, state, "listing_id", others, numeric).first()
    assert r["all_close"] and r["rows_stream"] == batch.count()


def test_dedupe_keeps_each_scrape_once_across_restarts(spark, sf_small):
    feed_table = pq.read_table(f"{sf_small}/listing_scrapes.parquet")
    schema = spark.read.parquet(f"{sf_small}/listing_scrapes.parquet").schema
    landing, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    land(landing, feed_table.slice(0, 500), 4)
    dedupe_scrapes(spark, read_feed(spark, landing, schema), root)
    pq.write_table(feed_table.slice(500), f"{landing}/part-100.parquet")
    out = dedupe_scrapes(spark, read_feed(spark, landing, schema), root)
    distinct = spark.read.parquet(f"{sf_small}/listing_scrapes.parquet").select("scrape_id").distinct().count()
    assert out.count() == distinct == out.select("scrape_id").distinct().count()


def test_merge_is_idempotent_and_order_free(spark):
    base = spark.createDataFrame([(1, None, "a"), (2, None, "b")], "k int, t int, v string")
    u1 = spark.createDataFrame([(1, 5, "new"), (3, 1, "c")], "k int, t int, v string")
    u2 = spark.createDataFrame([(1, 2, "old")], "k int, t int, v string")
    once = merge_latest(merge_latest(base, u1, "k", ["t"]), u2, "k", ["t"])
    twice = merge_latest(merge_latest(once, u1, "k", ["t"]), u2, "k", ["t"])
    other = merge_latest(merge_latest(base, u2, "k", ["t"]), u1, "k", ["t"])
    want = [(1, 5, "new"), (2, None, "b"), (3, 1, "c")]
    for df in (once, twice, other):
        assert sorted(tuple(r) for r in df.collect()) == want
    table = VersionedTable(spark, tempfile.mkdtemp() + "/t")
    table.commit(base, 0)
    table.merge(u1, "k", ["t"], 1)
    table.merge(u1, "k", ["t"], 1)
    assert table.latest_version() == 1
    assert sorted(tuple(r) for r in table.read().where(F.col("k") == 1).collect()) == [(1, 5, "new")]
