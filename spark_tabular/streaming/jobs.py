"""Streaming jobs over the scrape feed of a data folder.

Each job reads ``listing_scrapes`` as a stream, checkpoints its progress
under a fresh folder in the session's checkpoint root, and runs with an
``availableNow`` trigger: it processes everything delivered so far in
micro-batches and stops, and a restart with the same checkpoint resumes
where it left off. Sinks are exactly-once: the parquet file sink's own log,
or ``foreachBatch`` writes keyed by batch id that a replayed batch overwrites
rather than appends to.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.operators.merge import VersionedTable, latest_per_key
from spark_tabular.operators.metrics import all_close
from spark_tabular.operators.models import LinearModel
from spark_tabular.operators.validate import clean, nan_rules, quarantine
from spark_tabular.plans import listings as L
from spark_tabular.plans.recipes import FULL, PreparedModel
from spark_tabular.plans.workflows import fit_scorer
from spark_tabular.session import path_exists, run_folder, wide_rows
from spark_tabular.sources.tables import read_parquet_table
from spark_tabular.streaming.feed import drop_redeliveries, read_feed, run_to_end

FEED = "listing_scrapes"
ORDER = ["scraped_at", L.SCRAPE_KEY]


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    schema = read_parquet_table(spark, folder, FEED).schema
    # As a pattern, the path may name one file as well as a folder of parts.
    return read_feed(spark, f"{folder.rstrip('/')}/{FEED}.parque[t]", schema)


def dedupe_scrapes(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Append each distinct scrape of the ``feed`` stream once to ``<root>/scrapes``; return that table."""
    q = (drop_redeliveries(feed).writeStream.format("parquet")
         .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/scrapes")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{root}/scrapes")


def current_listings(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Each listing's latest scrape, kept in a versioned table updated per batch.

    A batch is reduced to its latest version per listing (a grouped max,
    combined map-side) and merged into the previous committed version by the
    same max, so late, older scrapes never replace newer ones and a replayed
    batch rewrites its own version identically.
    """
    cols = [L.FEED_KEY, L.SCRAPE_KEY, "scraped_at",
            *[c for c in feed.columns if c not in (L.FEED_KEY, L.SCRAPE_KEY, "scraped_at", "ingested_at")]]
    table = VersionedTable(spark, f"{root}/table")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch.select(*cols), L.FEED_KEY, ORDER)
        if table.latest_version(before=batch_id) is None:
            table.commit(latest, batch_id)
        else:
            table.merge(latest, L.FEED_KEY, ORDER, version=batch_id)

    q = (feed.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return table.read().select(*cols)


def stream_current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Latest scraped version of every listing, maintained while streaming the feed."""
    return current_listings(spark, _feed(spark, folder), run_folder(spark, "stream-current-listings"))


def stream_dedupe_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """The feed without redelivered copies: one row per scrape_id."""
    return dedupe_scrapes(spark, _feed(spark, folder), run_folder(spark, "stream-dedupe-scrapes"))


def stream_score_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct scrape scored by the model trained once on the labelled listings."""
    return score_scrapes(spark, folder, _feed(spark, folder), run_folder(spark, "stream-score-scrapes"))


def score_scrapes(spark: SparkSession, folder: str, feed: DataFrame, root: str, steps: int = 1000) -> DataFrame:
    """Score the ``feed`` stream into ``<root>/predictions``; return that table.

    The preparation statistics and weights are stored as JSON beside the
    stream's checkpoint. A later call with the same ``root`` resumes the stream
    and scores with the same frozen model.
    """
    if not path_exists(spark, f"{root}/model/_SUCCESS"):
        prep, _, model = fit_scorer(read_parquet_table(spark, folder, "listings"), FULL, 0.1, steps)
        spark.createDataFrame([(prep.to_json(), json.dumps(model.to_dict()))], "preparation string, model string") \
            .coalesce(1).write.mode("overwrite").json(f"{root}/model")
    stored = spark.read.json(f"{root}/model").first()
    prep = PreparedModel.from_json(stored["preparation"])
    model = LinearModel.from_dict(json.loads(stored["model"]))
    keep = [L.SCRAPE_KEY, L.FEED_KEY, "scraped_at"]
    scored = prep.transform(drop_redeliveries(feed), keep=keep) \
        .select(*keep, model.probability().alias("expensive"))
    with wide_rows(spark):
        q = (scored.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint")
             .option("path", f"{root}/predictions").trigger(availableNow=True).start())
        run_to_end(q)
    return spark.read.parquet(f"{root}/predictions")


def stream_validate_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """Bad cells of each distinct scrape, quarantined as the feed streams."""
    return validate_scrapes(spark, _feed(spark, folder), run_folder(spark, "stream-validate-scrapes"))


def validate_scrapes(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Quarantine bad cells of the ``feed`` stream under ``root``; return all of them.

    Each batch writes its bad cells and its cleaned rows (bad cells set to
    null) to folders named by batch id, so a replay overwrites, never doubles.
    A later call with the same ``root`` resumes the stream.
    """
    late = {"ingested_at": F.col("ingested_at") < F.col("scraped_at")}

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        quarantine(batch, L.SCRAPE_KEY, L.VALIDATION_RULES | nan_rules(batch), late) \
            .write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        clean(batch, L.VALIDATION_RULES | nan_rules(batch), late) \
            .write.mode("overwrite").parquet(f"{root}/clean/batch={batch_id}")
        batch.unpersist()

    q = (drop_redeliveries(feed).writeStream.foreachBatch(sink)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{root}/quarantine").select(L.SCRAPE_KEY, "column", "value")


def reconcile_stream_with_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the streamed current-listing state equals the batch computation."""
    streamed = stream_current_listings(spark, folder)
    feed = read_parquet_table(spark, folder, FEED).select(*streamed.columns)
    batch = latest_per_key(feed, L.FEED_KEY, ORDER)
    others = [c for c in streamed.columns if c != L.FEED_KEY]
    numeric = [f.name for f in streamed.schema if f.dataType.typeName() in ("double", "long", "integer")]
    return all_close(batch, streamed, L.FEED_KEY, others, numeric)
