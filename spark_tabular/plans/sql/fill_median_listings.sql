WITH m AS (
  SELECT
  median((host_listings_count)::DOUBLE) AS host_listings_count,
  median((host_total_listings_count)::DOUBLE) AS host_total_listings_count,
  median((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)::DOUBLE) AS latitude,
  median((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)::DOUBLE) AS longitude,
  median((accommodates)::DOUBLE) AS accommodates,
  median((availability_30)::DOUBLE) AS availability_30,
  median((availability_60)::DOUBLE) AS availability_60,
  median((availability_90)::DOUBLE) AS availability_90,
  median((availability_365)::DOUBLE) AS availability_365,
  median((number_of_reviews)::DOUBLE) AS number_of_reviews,
  median((number_of_reviews_ltm)::DOUBLE) AS number_of_reviews_ltm,
  median((number_of_reviews_l30d)::DOUBLE) AS number_of_reviews_l30d,
  median((CASE WHEN isnan(review_scores_rating) THEN NULL ELSE review_scores_rating END)::DOUBLE) AS review_scores_rating,
  median((CASE WHEN isnan(review_scores_accuracy) THEN NULL ELSE review_scores_accuracy END)::DOUBLE) AS review_scores_accuracy,
  median((CASE WHEN isnan(review_scores_cleanliness) THEN NULL ELSE review_scores_cleanliness END)::DOUBLE) AS review_scores_cleanliness,
  median((CASE WHEN isnan(review_scores_checkin) THEN NULL ELSE review_scores_checkin END)::DOUBLE) AS review_scores_checkin,
  median((CASE WHEN isnan(review_scores_communication) THEN NULL ELSE review_scores_communication END)::DOUBLE) AS review_scores_communication,
  median((CASE WHEN isnan(review_scores_location) THEN NULL ELSE review_scores_location END)::DOUBLE) AS review_scores_location,
  median((CASE WHEN isnan(review_scores_value) THEN NULL ELSE review_scores_value END)::DOUBLE) AS review_scores_value,
  median((calculated_host_listings_count_entire_homes)::DOUBLE) AS calculated_host_listings_count_entire_homes,
  median((calculated_host_listings_count_private_rooms)::DOUBLE) AS calculated_host_listings_count_private_rooms,
  median((calculated_host_listings_count_shared_rooms)::DOUBLE) AS calculated_host_listings_count_shared_rooms,
  median((maximum_nights)::DOUBLE) AS maximum_nights,
  median((CASE WHEN isnan(maximum_minimum_nights) THEN NULL ELSE maximum_minimum_nights END)::DOUBLE) AS maximum_minimum_nights,
  median((CASE WHEN isnan(maximum_maximum_nights) THEN NULL ELSE maximum_maximum_nights END)::DOUBLE) AS maximum_maximum_nights,
  median((CASE WHEN isnan(maximum_nights_avg_ntm) THEN NULL ELSE maximum_nights_avg_ntm END)::DOUBLE) AS maximum_nights_avg_ntm
  FROM listings
)
SELECT l.id,
  coalesce((l.host_listings_count)::DOUBLE, m.host_listings_count) AS host_listings_count,
  coalesce((l.host_total_listings_count)::DOUBLE, m.host_total_listings_count) AS host_total_listings_count,
  coalesce((CASE WHEN isnan(l.latitude) THEN NULL ELSE l.latitude END)::DOUBLE, m.latitude) AS latitude,
  coalesce((CASE WHEN isnan(l.longitude) THEN NULL ELSE l.longitude END)::DOUBLE, m.longitude) AS longitude,
  coalesce((l.accommodates)::DOUBLE, m.accommodates) AS accommodates,
  coalesce((l.availability_30)::DOUBLE, m.availability_30) AS availability_30,
  coalesce((l.availability_60)::DOUBLE, m.availability_60) AS availability_60,
  coalesce((l.availability_90)::DOUBLE, m.availability_90) AS availability_90,
  coalesce((l.availability_365)::DOUBLE, m.availability_365) AS availability_365,
  coalesce((l.number_of_reviews)::DOUBLE, m.number_of_reviews) AS number_of_reviews,
  coalesce((l.number_of_reviews_ltm)::DOUBLE, m.number_of_reviews_ltm) AS number_of_reviews_ltm,
  coalesce((l.number_of_reviews_l30d)::DOUBLE, m.number_of_reviews_l30d) AS number_of_reviews_l30d,
  coalesce((CASE WHEN isnan(l.review_scores_rating) THEN NULL ELSE l.review_scores_rating END)::DOUBLE, m.review_scores_rating) AS review_scores_rating,
  coalesce((CASE WHEN isnan(l.review_scores_accuracy) THEN NULL ELSE l.review_scores_accuracy END)::DOUBLE, m.review_scores_accuracy) AS review_scores_accuracy,
  coalesce((CASE WHEN isnan(l.review_scores_cleanliness) THEN NULL ELSE l.review_scores_cleanliness END)::DOUBLE, m.review_scores_cleanliness) AS review_scores_cleanliness,
  coalesce((CASE WHEN isnan(l.review_scores_checkin) THEN NULL ELSE l.review_scores_checkin END)::DOUBLE, m.review_scores_checkin) AS review_scores_checkin,
  coalesce((CASE WHEN isnan(l.review_scores_communication) THEN NULL ELSE l.review_scores_communication END)::DOUBLE, m.review_scores_communication) AS review_scores_communication,
  coalesce((CASE WHEN isnan(l.review_scores_location) THEN NULL ELSE l.review_scores_location END)::DOUBLE, m.review_scores_location) AS review_scores_location,
  coalesce((CASE WHEN isnan(l.review_scores_value) THEN NULL ELSE l.review_scores_value END)::DOUBLE, m.review_scores_value) AS review_scores_value,
  coalesce((l.calculated_host_listings_count_entire_homes)::DOUBLE, m.calculated_host_listings_count_entire_homes) AS calculated_host_listings_count_entire_homes,
  coalesce((l.calculated_host_listings_count_private_rooms)::DOUBLE, m.calculated_host_listings_count_private_rooms) AS calculated_host_listings_count_private_rooms,
  coalesce((l.calculated_host_listings_count_shared_rooms)::DOUBLE, m.calculated_host_listings_count_shared_rooms) AS calculated_host_listings_count_shared_rooms,
  coalesce((l.maximum_nights)::DOUBLE, m.maximum_nights) AS maximum_nights,
  coalesce((CASE WHEN isnan(l.maximum_minimum_nights) THEN NULL ELSE l.maximum_minimum_nights END)::DOUBLE, m.maximum_minimum_nights) AS maximum_minimum_nights,
  coalesce((CASE WHEN isnan(l.maximum_maximum_nights) THEN NULL ELSE l.maximum_maximum_nights END)::DOUBLE, m.maximum_maximum_nights) AS maximum_maximum_nights,
  coalesce((CASE WHEN isnan(l.maximum_nights_avg_ntm) THEN NULL ELSE l.maximum_nights_avg_ntm END)::DOUBLE, m.maximum_nights_avg_ntm) AS maximum_nights_avg_ntm
FROM listings l, m
