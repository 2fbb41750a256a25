"""The rental-listings tables: column groups the jobs and recipes refer to."""

from __future__ import annotations

KEY = "id"
LABEL = "expensive"
FEED_KEY = "listing_id"
SCRAPE_KEY = "scrape_id"

# Snapshot day of the listing exports; host ages are measured at the next midnight.
AS_OF = "2024-01-01 00:00:00"

REVIEW_SCORES = [
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value",
]
REVIEW_COUNTS = ["number_of_reviews", "number_of_reviews_ltm", "number_of_reviews_l30d"]
AVAILABILITY = ["availability_30", "availability_60", "availability_90", "availability_365"]
HOST_SPLITS = [
    "calculated_host_listings_count_entire_homes", "calculated_host_listings_count_private_rooms",
    "calculated_host_listings_count_shared_rooms",
]
NIGHTS_MAX = ["maximum_nights", "maximum_minimum_nights", "maximum_maximum_nights", "maximum_nights_avg_ntm"]
NIGHTS_MIN = ["minimum_nights", "minimum_minimum_nights", "minimum_maximum_nights", "minimum_nights_avg_ntm"]
FLAG_COLUMNS = ["host_is_superhost", "host_has_profile_pic", "host_identity_verified", "has_availability",
                "instant_bookable"]

# Columns the full preparation fills with their exact median.
MEDIAN_FILL = [
    "host_listings_count", "host_total_listings_count", "latitude", "longitude", "accommodates",
    *AVAILABILITY, *REVIEW_COUNTS, *REVIEW_SCORES, *HOST_SPLITS, *NIGHTS_MAX,
]

# Missing values and the constants the full preparation puts in their place.
CONSTANT_FILL = {
    "bedrooms": 0.0, "beds": 0.0, "reviews_per_month": 0.0, "minimum_minimum_nights": 0.0,
    "minimum_maximum_nights": 0.0, "minimum_nights_avg_ntm": 0.0, "calculated_host_listings_count": 0,
    "minimum_nights": 0, "host_identity_verified": "f",
}

# Size, availability and review columns used for correlation, PCA and F scores.
PROFILE_COLUMNS = [
    "accommodates", "bedrooms", "beds", "availability_30", "availability_60", "availability_90",
    "availability_365", "number_of_reviews", "number_of_reviews_ltm", "number_of_reviews_l30d",
    "review_scores_rating", "reviews_per_month",
]

# The design set of the small linear and logistic model jobs.
DESIGN_FEATURES = ["accommodates", "bedrooms", "beds", "review_scores_rating"]

# Raw columns of the complete-case regression.
COMPLETE_CASE_FEATURES = ["host_listings_count", "host_total_listings_count", "beds", "review_scores_rating"]

# A fixed logistic model on raw columns, used to exercise the metrics.
FIXED_LOGISTIC = ({"accommodates": 0.45, "bedrooms": 0.3, "beds": -0.1}, -3.0)
# A fixed linear model on raw columns.
FIXED_LINEAR = ({"accommodates": 0.08, "bedrooms": 0.05, "beds": -0.02}, 0.1)

# Expected format of each checked listing column.
VALIDATION_RULES = {
    "host_response_rate": "percent", "host_acceptance_rate": "percent",
    "host_since": "date", "first_review": "date", "last_review": "date",
    "host_verifications": "list", "amenities": "list",
    **{c: "flag" for c in FLAG_COLUMNS},
}


def stat_columns(numeric: list[str]) -> list[str]:
    """Numeric listing columns other than the keys and the label."""
    return [c for c in numeric if c not in (KEY, "host_id", LABEL, FEED_KEY, SCRAPE_KEY)]
