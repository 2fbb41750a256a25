WITH r AS (
  SELECT * FROM listings WHERE accommodates IS NOT NULL AND bedrooms IS NOT NULL AND NOT isnan(bedrooms) AND beds IS NOT NULL AND NOT isnan(beds) AND availability_30 IS NOT NULL AND availability_60 IS NOT NULL AND availability_90 IS NOT NULL AND availability_365 IS NOT NULL AND number_of_reviews IS NOT NULL AND number_of_reviews_ltm IS NOT NULL AND number_of_reviews_l30d IS NOT NULL AND review_scores_rating IS NOT NULL AND NOT isnan(review_scores_rating) AND reviews_per_month IS NOT NULL AND NOT isnan(reviews_per_month)
)
  SELECT 'accommodates' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(accommodates) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(accommodates, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(accommodates, beds) END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(accommodates, availability_30) END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(accommodates, availability_60) END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(accommodates, availability_90) END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(accommodates, availability_365) END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(accommodates, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(accommodates, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(accommodates, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(accommodates, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'accommodates' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(accommodates) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(accommodates, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(bedrooms, accommodates) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(bedrooms) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(bedrooms, beds) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(bedrooms, availability_30) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(bedrooms, availability_60) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(bedrooms, availability_90) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(bedrooms, availability_365) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(bedrooms, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(bedrooms, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(bedrooms, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(bedrooms, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'bedrooms' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(bedrooms) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(bedrooms, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(beds, accommodates) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(beds, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(beds) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(beds, availability_30) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(beds, availability_60) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(beds, availability_90) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(beds, availability_365) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(beds, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(beds, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(beds, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(beds, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'beds' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(beds) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(beds, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(availability_30, accommodates) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(availability_30, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(availability_30, beds) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(availability_30) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(availability_30, availability_60) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(availability_30, availability_90) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(availability_30, availability_365) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(availability_30, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(availability_30, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(availability_30, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(availability_30, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'availability_30' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(availability_30) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(availability_30, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(availability_60, accommodates) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(availability_60, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(availability_60, beds) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(availability_60, availability_30) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(availability_60) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(availability_60, availability_90) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(availability_60, availability_365) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(availability_60, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(availability_60, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(availability_60, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(availability_60, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'availability_60' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(availability_60) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(availability_60, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(availability_90, accommodates) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(availability_90, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(availability_90, beds) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(availability_90, availability_30) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(availability_90, availability_60) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(availability_90) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(availability_90, availability_365) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(availability_90, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(availability_90, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(availability_90, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(availability_90, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'availability_90' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(availability_90) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(availability_90, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(availability_365, accommodates) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(availability_365, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(availability_365, beds) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(availability_365, availability_30) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(availability_365, availability_60) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(availability_365, availability_90) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(availability_365) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(availability_365, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(availability_365, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(availability_365, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(availability_365, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'availability_365' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(availability_365) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(availability_365, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(number_of_reviews, accommodates) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(number_of_reviews, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(number_of_reviews, beds) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(number_of_reviews, availability_30) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(number_of_reviews, availability_60) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(number_of_reviews, availability_90) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(number_of_reviews, availability_365) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(number_of_reviews, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(number_of_reviews, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(number_of_reviews, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(number_of_reviews) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(number_of_reviews, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, accommodates) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, beds) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, availability_30) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, availability_60) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, availability_90) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, availability_365) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_ltm' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(number_of_reviews_ltm) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(number_of_reviews_ltm, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, accommodates) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, beds) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, availability_30) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, availability_60) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, availability_90) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, availability_365) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'number_of_reviews_l30d' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(number_of_reviews_l30d) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(number_of_reviews_l30d, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(review_scores_rating, accommodates) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(review_scores_rating, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(review_scores_rating, beds) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(review_scores_rating, availability_30) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(review_scores_rating, availability_60) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(review_scores_rating, availability_90) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(review_scores_rating, availability_365) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(review_scores_rating, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(review_scores_rating, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(review_scores_rating, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
  UNION ALL SELECT 'review_scores_rating' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(review_scores_rating) = 0 OR var_pop(reviews_per_month) = 0 THEN 0.0 ELSE corr(review_scores_rating, reviews_per_month) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'accommodates' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(accommodates) = 0 THEN 0.0 ELSE corr(reviews_per_month, accommodates) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'bedrooms' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(bedrooms) = 0 THEN 0.0 ELSE corr(reviews_per_month, bedrooms) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'beds' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(beds) = 0 THEN 0.0 ELSE corr(reviews_per_month, beds) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'availability_30' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(availability_30) = 0 THEN 0.0 ELSE corr(reviews_per_month, availability_30) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'availability_60' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(availability_60) = 0 THEN 0.0 ELSE corr(reviews_per_month, availability_60) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'availability_90' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(availability_90) = 0 THEN 0.0 ELSE corr(reviews_per_month, availability_90) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'availability_365' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(availability_365) = 0 THEN 0.0 ELSE corr(reviews_per_month, availability_365) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(number_of_reviews) = 0 THEN 0.0 ELSE corr(reviews_per_month, number_of_reviews) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'number_of_reviews_ltm' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(number_of_reviews_ltm) = 0 THEN 0.0 ELSE corr(reviews_per_month, number_of_reviews_ltm) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'number_of_reviews_l30d' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(number_of_reviews_l30d) = 0 THEN 0.0 ELSE corr(reviews_per_month, number_of_reviews_l30d) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 OR var_pop(review_scores_rating) = 0 THEN 0.0 ELSE corr(reviews_per_month, review_scores_rating) END AS corr FROM r
  UNION ALL SELECT 'reviews_per_month' AS col_a, 'reviews_per_month' AS col_b, CASE WHEN var_pop(reviews_per_month) = 0 THEN 0.0 ELSE 1.0 END AS corr FROM r
