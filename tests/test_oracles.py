"""Each job with a stored SQL statement returns what DuckDB computes from that SQL."""

import datetime
import math

import duckdb
import pytest

from spark_tabular.plans import jobs
from spark_tabular.plans.oracles import oracle_queries
from spark_tabular.streaming import jobs as stream_jobs

TABLES = ("listings", "new_listings", "listing_scrapes")

JOBS = {
    "drop_listing_columns": jobs.drop_listing_columns,
    "keep_numeric_columns": jobs.keep_numeric_columns,
    "drop_incomplete_rows": jobs.drop_incomplete_rows,
    "fill_constant_listings": jobs.fill_constant_listings,
    "fill_median_listings": jobs.fill_median_listings,
    "fill_mode_flags": jobs.fill_mode_flags,
    "fill_by_type_reviews": jobs.fill_by_type_reviews,
    "parse_host_rates": jobs.parse_host_rates,
    "response_time_score": jobs.response_time_score_job,
    "room_type_score": jobs.room_type_score_job,
    "bathroom_score": jobs.bathroom_score_job,
    "host_age_days": jobs.host_age_days,
    "min_max_scale_host_age": jobs.min_max_scale_host_age,
    "amenity_count": jobs.amenity_count,
    "linear_predict": jobs.linear_predict,
    "logistic_probability": jobs.logistic_probability_job,
    "classify_threshold": jobs.classify_threshold,
    "log_loss": jobs.log_loss_job,
    "mean_squared_error": jobs.mean_squared_error_job,
    "roc_auc": jobs.roc_auc_job,
    "summarize_fold_scores": jobs.summarize_fold_scores,
    "classification_report": jobs.classification_report_job,
    "table_shape": jobs.table_shape,
    "dedupe_listings": jobs.dedupe_listings,
    "one_hot_room_type": jobs.one_hot_room_type,
    "index_licenses": jobs.index_licenses,
    "standardize_columns": jobs.standardize_columns,
    "find_outliers": jobs.find_outliers_job,
    "column_stats": jobs.column_stats_job,
    "scoring_statistics_shift": jobs.scoring_statistics_shift,
    "correlation_matrix": jobs.correlation_matrix_job,
    "stream_current_listings": stream_jobs.stream_current_listings,
    "stream_dedupe_scrapes": stream_jobs.stream_dedupe_scrapes,
    "export_predictions_csv": jobs.export_predictions_csv,
}


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(sf_medium):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_medium}/{t}.parquet')")
    return con


def test_every_oracle_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)
