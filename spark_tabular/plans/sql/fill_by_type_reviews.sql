SELECT id,
  coalesce(CASE WHEN isnan(review_scores_rating) THEN NULL ELSE review_scores_rating END, 0.0) AS review_scores_rating,
  coalesce(CASE WHEN isnan(review_scores_accuracy) THEN NULL ELSE review_scores_accuracy END, 0.0) AS review_scores_accuracy,
  coalesce(CASE WHEN isnan(review_scores_cleanliness) THEN NULL ELSE review_scores_cleanliness END, 0.0) AS review_scores_cleanliness,
  coalesce(CASE WHEN isnan(review_scores_checkin) THEN NULL ELSE review_scores_checkin END, 0.0) AS review_scores_checkin,
  coalesce(CASE WHEN isnan(review_scores_communication) THEN NULL ELSE review_scores_communication END, 0.0) AS review_scores_communication,
  coalesce(CASE WHEN isnan(review_scores_location) THEN NULL ELSE review_scores_location END, 0.0) AS review_scores_location,
  coalesce(CASE WHEN isnan(review_scores_value) THEN NULL ELSE review_scores_value END, 0.0) AS review_scores_value,
  coalesce(CASE WHEN isnan(reviews_per_month) THEN NULL ELSE reviews_per_month END, 0.0) AS reviews_per_month
FROM listings
