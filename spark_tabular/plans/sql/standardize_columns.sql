WITH s AS (
  SELECT
    avg(host_listings_count) AS host_listings_count_m, stddev_pop(host_listings_count) AS host_listings_count_sd,
    avg(host_total_listings_count) AS host_total_listings_count_m, stddev_pop(host_total_listings_count) AS host_total_listings_count_sd,
    avg(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS latitude_m, stddev_pop(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS latitude_sd,
    avg(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS longitude_m, stddev_pop(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS longitude_sd,
    avg(accommodates) AS accommodates_m, stddev_pop(accommodates) AS accommodates_sd,
    avg(CASE WHEN isnan(bedrooms) THEN NULL ELSE bedrooms END) AS bedrooms_m, stddev_pop(CASE WHEN isnan(bedrooms) THEN NULL ELSE bedrooms END) AS bedrooms_sd,
    avg(CASE WHEN isnan(beds) THEN NULL ELSE beds END) AS beds_m, stddev_pop(CASE WHEN isnan(beds) THEN NULL ELSE beds END) AS beds_sd,
    avg(minimum_nights) AS minimum_nights_m, stddev_pop(minimum_nights) AS minimum_nights_sd,
    avg(maximum_nights) AS maximum_nights_m, stddev_pop(maximum_nights) AS maximum_nights_sd,
    avg(CASE WHEN isnan(minimum_minimum_nights) THEN NULL ELSE minimum_minimum_nights END) AS minimum_minimum_nights_m, stddev_pop(CASE WHEN isnan(minimum_minimum_nights) THEN NULL ELSE minimum_minimum_nights END) AS minimum_minimum_nights_sd,
    avg(CASE WHEN isnan(maximum_minimum_nights) THEN NULL ELSE maximum_minimum_nights END) AS maximum_minimum_nights_m, stddev_pop(CASE WHEN isnan(maximum_minimum_nights) THEN NULL ELSE maximum_minimum_nights END) AS maximum_minimum_nights_sd,
    avg(CASE WHEN isnan(minimum_maximum_nights) THEN NULL ELSE minimum_maximum_nights END) AS minimum_maximum_nights_m, stddev_pop(CASE WHEN isnan(minimum_maximum_nights) THEN NULL ELSE minimum_maximum_nights END) AS minimum_maximum_nights_sd,
    avg(CASE WHEN isnan(maximum_maximum_nights) THEN NULL ELSE maximum_maximum_nights END) AS maximum_maximum_nights_m, stddev_pop(CASE WHEN isnan(maximum_maximum_nights) THEN NULL ELSE maximum_maximum_nights END) AS maximum_maximum_nights_sd,
    avg(CASE WHEN isnan(minimum_nights_avg_ntm) THEN NULL ELSE minimum_nights_avg_ntm END) AS minimum_nights_avg_ntm_m, stddev_pop(CASE WHEN isnan(minimum_nights_avg_ntm) THEN NULL ELSE minimum_nights_avg_ntm END) AS minimum_nights_avg_ntm_sd,
    avg(CASE WHEN isnan(maximum_nights_avg_ntm) THEN NULL ELSE maximum_nights_avg_ntm END) AS maximum_nights_avg_ntm_m, stddev_pop(CASE WHEN isnan(maximum_nights_avg_ntm) THEN NULL ELSE maximum_nights_avg_ntm END) AS maximum_nights_avg_ntm_sd,
    avg(availability_30) AS availability_30_m, stddev_pop(availability_30) AS availability_30_sd,
    avg(availability_60) AS availability_60_m, stddev_pop(availability_60) AS availability_60_sd,
    avg(availability_90) AS availability_90_m, stddev_pop(availability_90) AS availability_90_sd,
    avg(availability_365) AS availability_365_m, stddev_pop(availability_365) AS availability_365_sd,
    avg(number_of_reviews) AS number_of_reviews_m, stddev_pop(number_of_reviews) AS number_of_reviews_sd,
    avg(number_of_reviews_ltm) AS number_of_reviews_ltm_m, stddev_pop(number_of_reviews_ltm) AS number_of_reviews_ltm_sd,
    avg(number_of_reviews_l30d) AS number_of_reviews_l30d_m, stddev_pop(number_of_reviews_l30d) AS number_of_reviews_l30d_sd,
    avg(CASE WHEN isnan(review_scores_rating) THEN NULL ELSE review_scores_rating END) AS review_scores_rating_m, stddev_pop(CASE WHEN isnan(review_scores_rating) THEN NULL ELSE review_scores_rating END) AS review_scores_rating_sd,
    avg(CASE WHEN isnan(review_scores_accuracy) THEN NULL ELSE review_scores_accuracy END) AS review_scores_accuracy_m, stddev_pop(CASE WHEN isnan(review_scores_accuracy) THEN NULL ELSE review_scores_accuracy END) AS review_scores_accuracy_sd,
    avg(CASE WHEN isnan(review_scores_cleanliness) THEN NULL ELSE review_scores_cleanliness END) AS review_scores_cleanliness_m, stddev_pop(CASE WHEN isnan(review_scores_cleanliness) THEN NULL ELSE review_scores_cleanliness END) AS review_scores_cleanliness_sd,
    avg(CASE WHEN isnan(review_scores_checkin) THEN NULL ELSE review_scores_checkin END) AS review_scores_checkin_m, stddev_pop(CASE WHEN isnan(review_scores_checkin) THEN NULL ELSE review_scores_checkin END) AS review_scores_checkin_sd,
    avg(CASE WHEN isnan(review_scores_communication) THEN NULL ELSE review_scores_communication END) AS review_scores_communication_m, stddev_pop(CASE WHEN isnan(review_scores_communication) THEN NULL ELSE review_scores_communication END) AS review_scores_communication_sd,
    avg(CASE WHEN isnan(review_scores_location) THEN NULL ELSE review_scores_location END) AS review_scores_location_m, stddev_pop(CASE WHEN isnan(review_scores_location) THEN NULL ELSE review_scores_location END) AS review_scores_location_sd,
    avg(CASE WHEN isnan(review_scores_value) THEN NULL ELSE review_scores_value END) AS review_scores_value_m, stddev_pop(CASE WHEN isnan(review_scores_value) THEN NULL ELSE review_scores_value END) AS review_scores_value_sd,
    avg(calculated_host_listings_count) AS calculated_host_listings_count_m, stddev_pop(calculated_host_listings_count) AS calculated_host_listings_count_sd,
    avg(calculated_host_listings_count_entire_homes) AS calculated_host_listings_count_entire_homes_m, stddev_pop(calculated_host_listings_count_entire_homes) AS calculated_host_listings_count_entire_homes_sd,
    avg(calculated_host_listings_count_private_rooms) AS calculated_host_listings_count_private_rooms_m, stddev_pop(calculated_host_listings_count_private_rooms) AS calculated_host_listings_count_private_rooms_sd,
    avg(calculated_host_listings_count_shared_rooms) AS calculated_host_listings_count_shared_rooms_m, stddev_pop(calculated_host_listings_count_shared_rooms) AS calculated_host_listings_count_shared_rooms_sd,
    avg(CASE WHEN isnan(reviews_per_month) THEN NULL ELSE reviews_per_month END) AS reviews_per_month_m, stddev_pop(CASE WHEN isnan(reviews_per_month) THEN NULL ELSE reviews_per_month END) AS reviews_per_month_sd
  FROM listings
)
SELECT l.id,
  CASE WHEN s.host_listings_count_sd = 0 AND (l.host_listings_count) IS NOT NULL THEN 0.0 ELSE ((l.host_listings_count) - s.host_listings_count_m) / s.host_listings_count_sd END AS host_listings_count,
  CASE WHEN s.host_total_listings_count_sd = 0 AND (l.host_total_listings_count) IS NOT NULL THEN 0.0 ELSE ((l.host_total_listings_count) - s.host_total_listings_count_m) / s.host_total_listings_count_sd END AS host_total_listings_count,
  CASE WHEN s.latitude_sd = 0 AND (CASE WHEN isnan(l.latitude) THEN NULL ELSE l.latitude END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.latitude) THEN NULL ELSE l.latitude END) - s.latitude_m) / s.latitude_sd END AS latitude,
  CASE WHEN s.longitude_sd = 0 AND (CASE WHEN isnan(l.longitude) THEN NULL ELSE l.longitude END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.longitude) THEN NULL ELSE l.longitude END) - s.longitude_m) / s.longitude_sd END AS longitude,
  CASE WHEN s.accommodates_sd = 0 AND (l.accommodates) IS NOT NULL THEN 0.0 ELSE ((l.accommodates) - s.accommodates_m) / s.accommodates_sd END AS accommodates,
  CASE WHEN s.bedrooms_sd = 0 AND (CASE WHEN isnan(l.bedrooms) THEN NULL ELSE l.bedrooms END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.bedrooms) THEN NULL ELSE l.bedrooms END) - s.bedrooms_m) / s.bedrooms_sd END AS bedrooms,
  CASE WHEN s.beds_sd = 0 AND (CASE WHEN isnan(l.beds) THEN NULL ELSE l.beds END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.beds) THEN NULL ELSE l.beds END) - s.beds_m) / s.beds_sd END AS beds,
  CASE WHEN s.minimum_nights_sd = 0 AND (l.minimum_nights) IS NOT NULL THEN 0.0 ELSE ((l.minimum_nights) - s.minimum_nights_m) / s.minimum_nights_sd END AS minimum_nights,
  CASE WHEN s.maximum_nights_sd = 0 AND (l.maximum_nights) IS NOT NULL THEN 0.0 ELSE ((l.maximum_nights) - s.maximum_nights_m) / s.maximum_nights_sd END AS maximum_nights,
  CASE WHEN s.minimum_minimum_nights_sd = 0 AND (CASE WHEN isnan(l.minimum_minimum_nights) THEN NULL ELSE l.minimum_minimum_nights END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.minimum_minimum_nights) THEN NULL ELSE l.minimum_minimum_nights END) - s.minimum_minimum_nights_m) / s.minimum_minimum_nights_sd END AS minimum_minimum_nights,
  CASE WHEN s.maximum_minimum_nights_sd = 0 AND (CASE WHEN isnan(l.maximum_minimum_nights) THEN NULL ELSE l.maximum_minimum_nights END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.maximum_minimum_nights) THEN NULL ELSE l.maximum_minimum_nights END) - s.maximum_minimum_nights_m) / s.maximum_minimum_nights_sd END AS maximum_minimum_nights,
  CASE WHEN s.minimum_maximum_nights_sd = 0 AND (CASE WHEN isnan(l.minimum_maximum_nights) THEN NULL ELSE l.minimum_maximum_nights END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.minimum_maximum_nights) THEN NULL ELSE l.minimum_maximum_nights END) - s.minimum_maximum_nights_m) / s.minimum_maximum_nights_sd END AS minimum_maximum_nights,
  CASE WHEN s.maximum_maximum_nights_sd = 0 AND (CASE WHEN isnan(l.maximum_maximum_nights) THEN NULL ELSE l.maximum_maximum_nights END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.maximum_maximum_nights) THEN NULL ELSE l.maximum_maximum_nights END) - s.maximum_maximum_nights_m) / s.maximum_maximum_nights_sd END AS maximum_maximum_nights,
  CASE WHEN s.minimum_nights_avg_ntm_sd = 0 AND (CASE WHEN isnan(l.minimum_nights_avg_ntm) THEN NULL ELSE l.minimum_nights_avg_ntm END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.minimum_nights_avg_ntm) THEN NULL ELSE l.minimum_nights_avg_ntm END) - s.minimum_nights_avg_ntm_m) / s.minimum_nights_avg_ntm_sd END AS minimum_nights_avg_ntm,
  CASE WHEN s.maximum_nights_avg_ntm_sd = 0 AND (CASE WHEN isnan(l.maximum_nights_avg_ntm) THEN NULL ELSE l.maximum_nights_avg_ntm END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.maximum_nights_avg_ntm) THEN NULL ELSE l.maximum_nights_avg_ntm END) - s.maximum_nights_avg_ntm_m) / s.maximum_nights_avg_ntm_sd END AS maximum_nights_avg_ntm,
  CASE WHEN s.availability_30_sd = 0 AND (l.availability_30) IS NOT NULL THEN 0.0 ELSE ((l.availability_30) - s.availability_30_m) / s.availability_30_sd END AS availability_30,
  CASE WHEN s.availability_60_sd = 0 AND (l.availability_60) IS NOT NULL THEN 0.0 ELSE ((l.availability_60) - s.availability_60_m) / s.availability_60_sd END AS availability_60,
  CASE WHEN s.availability_90_sd = 0 AND (l.availability_90) IS NOT NULL THEN 0.0 ELSE ((l.availability_90) - s.availability_90_m) / s.availability_90_sd END AS availability_90,
  CASE WHEN s.availability_365_sd = 0 AND (l.availability_365) IS NOT NULL THEN 0.0 ELSE ((l.availability_365) - s.availability_365_m) / s.availability_365_sd END AS availability_365,
  CASE WHEN s.number_of_reviews_sd = 0 AND (l.number_of_reviews) IS NOT NULL THEN 0.0 ELSE ((l.number_of_reviews) - s.number_of_reviews_m) / s.number_of_reviews_sd END AS number_of_reviews,
  CASE WHEN s.number_of_reviews_ltm_sd = 0 AND (l.number_of_reviews_ltm) IS NOT NULL THEN 0.0 ELSE ((l.number_of_reviews_ltm) - s.number_of_reviews_ltm_m) / s.number_of_reviews_ltm_sd END AS number_of_reviews_ltm,
  CASE WHEN s.number_of_reviews_l30d_sd = 0 AND (l.number_of_reviews_l30d) IS NOT NULL THEN 0.0 ELSE ((l.number_of_reviews_l30d) - s.number_of_reviews_l30d_m) / s.number_of_reviews_l30d_sd END AS number_of_reviews_l30d,
  CASE WHEN s.review_scores_rating_sd = 0 AND (CASE WHEN isnan(l.review_scores_rating) THEN NULL ELSE l.review_scores_rating END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.review_scores_rating) THEN NULL ELSE l.review_scores_rating END) - s.review_scores_rating_m) / s.review_scores_rating_sd END AS review_scores_rating,
  CASE WHEN s.review_scores_accuracy_sd = 0 AND (CASE WHEN isnan(l.review_scores_accuracy) THEN NULL ELSE l.review_scores_accuracy END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.review_scores_accuracy) THEN NULL ELSE l.review_scores_accuracy END) - s.review_scores_accuracy_m) / s.review_scores_accuracy_sd END AS review_scores_accuracy,
  CASE WHEN s.review_scores_cleanliness_sd = 0 AND (CASE WHEN isnan(l.review_scores_cleanliness) THEN NULL ELSE l.review_scores_cleanliness END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.review_scores_cleanliness) THEN NULL ELSE l.review_scores_cleanliness END) - s.review_scores_cleanliness_m) / s.review_scores_cleanliness_sd END AS review_scores_cleanliness,
  CASE WHEN s.review_scores_checkin_sd = 0 AND (CASE WHEN isnan(l.review_scores_checkin) THEN NULL ELSE l.review_scores_checkin END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.review_scores_checkin) THEN NULL ELSE l.review_scores_checkin END) - s.review_scores_checkin_m) / s.review_scores_checkin_sd END AS review_scores_checkin,
  CASE WHEN s.review_scores_communication_sd = 0 AND (CASE WHEN isnan(l.review_scores_communication) THEN NULL ELSE l.review_scores_communication END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.review_scores_communication) THEN NULL ELSE l.review_scores_communication END) - s.review_scores_communication_m) / s.review_scores_communication_sd END AS review_scores_communication,
  CASE WHEN s.review_scores_location_sd = 0 AND (CASE WHEN isnan(l.review_scores_location) THEN NULL ELSE l.review_scores_location END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.review_scores_location) THEN NULL ELSE l.review_scores_location END) - s.review_scores_location_m) / s.review_scores_location_sd END AS review_scores_location,
  CASE WHEN s.review_scores_value_sd = 0 AND (CASE WHEN isnan(l.review_scores_value) THEN NULL ELSE l.review_scores_value END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.review_scores_value) THEN NULL ELSE l.review_scores_value END) - s.review_scores_value_m) / s.review_scores_value_sd END AS review_scores_value,
  CASE WHEN s.calculated_host_listings_count_sd = 0 AND (l.calculated_host_listings_count) IS NOT NULL THEN 0.0 ELSE ((l.calculated_host_listings_count) - s.calculated_host_listings_count_m) / s.calculated_host_listings_count_sd END AS calculated_host_listings_count,
  CASE WHEN s.calculated_host_listings_count_entire_homes_sd = 0 AND (l.calculated_host_listings_count_entire_homes) IS NOT NULL THEN 0.0 ELSE ((l.calculated_host_listings_count_entire_homes) - s.calculated_host_listings_count_entire_homes_m) / s.calculated_host_listings_count_entire_homes_sd END AS calculated_host_listings_count_entire_homes,
  CASE WHEN s.calculated_host_listings_count_private_rooms_sd = 0 AND (l.calculated_host_listings_count_private_rooms) IS NOT NULL THEN 0.0 ELSE ((l.calculated_host_listings_count_private_rooms) - s.calculated_host_listings_count_private_rooms_m) / s.calculated_host_listings_count_private_rooms_sd END AS calculated_host_listings_count_private_rooms,
  CASE WHEN s.calculated_host_listings_count_shared_rooms_sd = 0 AND (l.calculated_host_listings_count_shared_rooms) IS NOT NULL THEN 0.0 ELSE ((l.calculated_host_listings_count_shared_rooms) - s.calculated_host_listings_count_shared_rooms_m) / s.calculated_host_listings_count_shared_rooms_sd END AS calculated_host_listings_count_shared_rooms,
  CASE WHEN s.reviews_per_month_sd = 0 AND (CASE WHEN isnan(l.reviews_per_month) THEN NULL ELSE l.reviews_per_month END) IS NOT NULL THEN 0.0 ELSE ((CASE WHEN isnan(l.reviews_per_month) THEN NULL ELSE l.reviews_per_month END) - s.reviews_per_month_m) / s.reviews_per_month_sd END AS reviews_per_month
FROM listings l, s
