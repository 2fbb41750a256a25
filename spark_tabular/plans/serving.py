"""Jobs that serve the scoring model: publish it, explain it, and follow its scores.

The model is trained once on the labelled listings, stored, and used as stored:
everything that it learned stays as it was, whatever the rows to score look like.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.functions.columns import classify
from spark_tabular.operators.frame import dedupe_by_key
from spark_tabular.plans import listings as L
from spark_tabular.plans.stages import scoring_pipeline
from spark_tabular.session import run_folder, settled, spread
from spark_tabular.sources.tables import read_parquet_table

STEPS = 1000


def publish(train: DataFrame, path: str, steps: int = STEPS) -> PipelineModel:
    """Train on labelled listings, store preparation and model together, and return the stored copy."""
    scoring_pipeline(steps=steps).fit(spread(train)).write().save(path)
    return PipelineModel.load(path)


def _published(spark: SparkSession, folder: str) -> PipelineModel:
    return publish(read_parquet_table(spark, folder, "listings"), f"{run_folder(spark, 'scoring-model')}/model")


def describe_model(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """(feature, fill, mean, deviation, weight) of a stored model, and its intercept.

    ``fill`` is the value that a listing without any cell gets, before
    standardizing; host age is told in days. ``listings`` gives only the columns.
    """
    spark = listings.sparkSession
    prepared, classifier = model.stages[0].prepared, model.stages[1]
    nothing = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in listings.schema])
    fills = prepared.unscaled(nothing).first()
    rows = []
    for name, weight in zip(classifier.getOrDefault("names"), classifier.getOrDefault("weights"), strict=True):
        fill, (mean, deviation) = float(fills[name]), prepared.scaling[name]
        if name == "host_since":
            youngest, oldest = prepared.host_age_bounds
            days = oldest - youngest
            fill, mean, deviation = youngest + fill * days, youngest + mean * days, deviation * days
        rows.append((name, fill, mean, deviation, weight))
    rows.append(("intercept", None, None, None, classifier.getOrDefault("intercept")))
    return spark.createDataFrame(rows, "feature string, fill double, mean double, deviation double, weight double")


def explain_scores(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """(id, feature, contribution): what moves each listing's log odds; with the intercept they add up to them."""
    classifier = model.stages[1]
    names = F.array(*map(F.lit, [*classifier.getOrDefault("names"), "intercept"]))
    parts = F.concat(classifier.contributions(), F.array(F.lit(classifier.getOrDefault("intercept"))))
    rows = model.stages[0].transform(dedupe_by_key(listings, L.KEY)).select(L.KEY, F.explode(F.arrays_zip(names.alias("feature"), parts.alias("contribution"))).alias("part"))
    return rows.select(L.KEY, "part.feature", "part.contribution")


def score_feed(model: PipelineModel, feed: DataFrame) -> DataFrame:
    """(listing_id, scrape_id, scraped_at, expensive) of each distinct scrape; only these narrow rows are stored and shuffled."""
    scored = model.transform(spread(feed)).select(L.FEED_KEY, L.SCRAPE_KEY, "scraped_at", F.col("probability").alias("expensive"))
    return dedupe_by_key(settled(scored, "scores"), L.SCRAPE_KEY)


def score_versions(model: PipelineModel, snapshots: list[DataFrame], feed: DataFrame) -> DataFrame:
    """The scored scrapes, and each listing's snapshot as its first version, without scrape and time."""
    versions = score_feed(model, feed)
    for snapshot in snapshots:
        first = model.transform(spread(snapshot)).select(
            F.col(L.KEY).alias(L.FEED_KEY), F.lit(None).cast("long").alias(L.SCRAPE_KEY), F.lit(None).cast("timestamp").alias("scraped_at"),
            F.col("probability").alias("expensive"))
        versions = versions.unionByName(dedupe_by_key(settled(first, "scores"), L.FEED_KEY))
    return versions


def latest_scores(versions: DataFrame) -> DataFrame:
    """(listing_id, updated_at, expensive, band) by each listing's latest version."""
    latest = F.max(F.struct("scraped_at", L.SCRAPE_KEY, "expensive")).alias("last")  # null is the least, so any scrape beats the snapshot
    return versions.groupBy(L.FEED_KEY).agg(latest).select(
        L.FEED_KEY, F.col("last.scraped_at").alias("updated_at"), "last.expensive", classify("last.expensive").alias("band"))


def band_changes(versions: DataFrame) -> DataFrame:
    """Scrapes whose band differs from that of the listing's version before."""
    order = Window.partitionBy(L.FEED_KEY).orderBy(F.asc_nulls_first("scraped_at"), L.SCRAPE_KEY)
    steps = versions.withColumn("previous_expensive", F.lag("expensive").over(order))
    return steps.where(classify("expensive") != classify("previous_expensive")).select(
        L.FEED_KEY, L.SCRAPE_KEY, F.col("scraped_at").alias("changed_at"), classify("expensive").alias("band"), "expensive", "previous_expensive")


def monthly_drift(scores: DataFrame, train: DataFrame) -> DataFrame:
    """Scrapes, listings and mean scores by month (UTC), beside the share of expensive training listings."""
    share = train.agg(F.avg((F.col(L.LABEL) == 1).cast("double"))).first()[0]
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86400).cast("int"))
    return scores.groupBy(F.substring(day.cast("string"), 1, 7).alias("month")).agg(
        F.count("*").alias("scrapes"), F.count_distinct(L.FEED_KEY).alias("listings"), F.avg("expensive").alias("mean_expensive"),
        F.avg(classify("expensive").cast("double")).alias("share_expensive")).withColumn("training_share", F.lit(share))


def publish_scoring_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the scoring model; report what the stored copy holds."""
    return describe_model(_published(spark, folder), read_parquet_table(spark, folder, "listings"))


def explain_new_listing_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every feature moves each new listing's score."""
    return explain_scores(_published(spark, folder), read_parquet_table(spark, folder, "new_listings"))


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = [read_parquet_table(spark, folder, t) for t in ("listings", "new_listings")]
    return score_versions(_published(spark, folder), snapshots, read_parquet_table(spark, folder, "listing_scrapes"))


def score_current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The served price band of every listing, by its latest scrape or else its snapshot."""
    return latest_scores(_versions(spark, folder))


def track_band_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every scrape at which a listing's served price band flips."""
    return band_changes(_versions(spark, folder))


def monthly_score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Served scores month by month, to see when the model needs training anew."""
    scores = score_feed(_published(spark, folder), read_parquet_table(spark, folder, "listing_scrapes"))
    return monthly_drift(scores, read_parquet_table(spark, folder, "listings"))
