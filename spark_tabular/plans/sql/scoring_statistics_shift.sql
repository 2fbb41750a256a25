WITH tr AS (
  SELECT "column", avg(value) AS m, median(value) AS med FROM (
    SELECT 'host_listings_count' AS "column", (host_listings_count)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'host_total_listings_count' AS "column", (host_total_listings_count)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'latitude' AS "column", (CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'longitude' AS "column", (CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'accommodates' AS "column", (accommodates)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'bedrooms' AS "column", (CASE WHEN isnan(bedrooms) THEN NULL ELSE bedrooms END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'beds' AS "column", (CASE WHEN isnan(beds) THEN NULL ELSE beds END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'minimum_nights' AS "column", (minimum_nights)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'maximum_nights' AS "column", (maximum_nights)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'minimum_minimum_nights' AS "column", (CASE WHEN isnan(minimum_minimum_nights) THEN NULL ELSE minimum_minimum_nights END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'maximum_minimum_nights' AS "column", (CASE WHEN isnan(maximum_minimum_nights) THEN NULL ELSE maximum_minimum_nights END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'minimum_maximum_nights' AS "column", (CASE WHEN isnan(minimum_maximum_nights) THEN NULL ELSE minimum_maximum_nights END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'maximum_maximum_nights' AS "column", (CASE WHEN isnan(maximum_maximum_nights) THEN NULL ELSE maximum_maximum_nights END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'minimum_nights_avg_ntm' AS "column", (CASE WHEN isnan(minimum_nights_avg_ntm) THEN NULL ELSE minimum_nights_avg_ntm END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'maximum_nights_avg_ntm' AS "column", (CASE WHEN isnan(maximum_nights_avg_ntm) THEN NULL ELSE maximum_nights_avg_ntm END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'availability_30' AS "column", (availability_30)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'availability_60' AS "column", (availability_60)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'availability_90' AS "column", (availability_90)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'availability_365' AS "column", (availability_365)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'number_of_reviews' AS "column", (number_of_reviews)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'number_of_reviews_ltm' AS "column", (number_of_reviews_ltm)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'number_of_reviews_l30d' AS "column", (number_of_reviews_l30d)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'review_scores_rating' AS "column", (CASE WHEN isnan(review_scores_rating) THEN NULL ELSE review_scores_rating END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'review_scores_accuracy' AS "column", (CASE WHEN isnan(review_scores_accuracy) THEN NULL ELSE review_scores_accuracy END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'review_scores_cleanliness' AS "column", (CASE WHEN isnan(review_scores_cleanliness) THEN NULL ELSE review_scores_cleanliness END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'review_scores_checkin' AS "column", (CASE WHEN isnan(review_scores_checkin) THEN NULL ELSE review_scores_checkin END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'review_scores_communication' AS "column", (CASE WHEN isnan(review_scores_communication) THEN NULL ELSE review_scores_communication END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'review_scores_location' AS "column", (CASE WHEN isnan(review_scores_location) THEN NULL ELSE review_scores_location END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'review_scores_value' AS "column", (CASE WHEN isnan(review_scores_value) THEN NULL ELSE review_scores_value END)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'calculated_host_listings_count' AS "column", (calculated_host_listings_count)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'calculated_host_listings_count_entire_homes' AS "column", (calculated_host_listings_count_entire_homes)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'calculated_host_listings_count_private_rooms' AS "column", (calculated_host_listings_count_private_rooms)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'calculated_host_listings_count_shared_rooms' AS "column", (calculated_host_listings_count_shared_rooms)::DOUBLE AS value FROM listings
    UNION ALL SELECT 'reviews_per_month' AS "column", (CASE WHEN isnan(reviews_per_month) THEN NULL ELSE reviews_per_month END)::DOUBLE AS value FROM listings
  ) GROUP BY 1
),
sc AS (
  SELECT "column", avg(value) AS m, median(value) AS med FROM (
    SELECT 'host_listings_count' AS "column", (host_listings_count)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'host_total_listings_count' AS "column", (host_total_listings_count)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'latitude' AS "column", (CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'longitude' AS "column", (CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'accommodates' AS "column", (accommodates)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'bedrooms' AS "column", (CASE WHEN isnan(bedrooms) THEN NULL ELSE bedrooms END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'beds' AS "column", (CASE WHEN isnan(beds) THEN NULL ELSE beds END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'minimum_nights' AS "column", (minimum_nights)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'maximum_nights' AS "column", (maximum_nights)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'minimum_minimum_nights' AS "column", (CASE WHEN isnan(minimum_minimum_nights) THEN NULL ELSE minimum_minimum_nights END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'maximum_minimum_nights' AS "column", (CASE WHEN isnan(maximum_minimum_nights) THEN NULL ELSE maximum_minimum_nights END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'minimum_maximum_nights' AS "column", (CASE WHEN isnan(minimum_maximum_nights) THEN NULL ELSE minimum_maximum_nights END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'maximum_maximum_nights' AS "column", (CASE WHEN isnan(maximum_maximum_nights) THEN NULL ELSE maximum_maximum_nights END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'minimum_nights_avg_ntm' AS "column", (CASE WHEN isnan(minimum_nights_avg_ntm) THEN NULL ELSE minimum_nights_avg_ntm END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'maximum_nights_avg_ntm' AS "column", (CASE WHEN isnan(maximum_nights_avg_ntm) THEN NULL ELSE maximum_nights_avg_ntm END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'availability_30' AS "column", (availability_30)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'availability_60' AS "column", (availability_60)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'availability_90' AS "column", (availability_90)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'availability_365' AS "column", (availability_365)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'number_of_reviews' AS "column", (number_of_reviews)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'number_of_reviews_ltm' AS "column", (number_of_reviews_ltm)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'number_of_reviews_l30d' AS "column", (number_of_reviews_l30d)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'review_scores_rating' AS "column", (CASE WHEN isnan(review_scores_rating) THEN NULL ELSE review_scores_rating END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'review_scores_accuracy' AS "column", (CASE WHEN isnan(review_scores_accuracy) THEN NULL ELSE review_scores_accuracy END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'review_scores_cleanliness' AS "column", (CASE WHEN isnan(review_scores_cleanliness) THEN NULL ELSE review_scores_cleanliness END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'review_scores_checkin' AS "column", (CASE WHEN isnan(review_scores_checkin) THEN NULL ELSE review_scores_checkin END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'review_scores_communication' AS "column", (CASE WHEN isnan(review_scores_communication) THEN NULL ELSE review_scores_communication END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'review_scores_location' AS "column", (CASE WHEN isnan(review_scores_location) THEN NULL ELSE review_scores_location END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'review_scores_value' AS "column", (CASE WHEN isnan(review_scores_value) THEN NULL ELSE review_scores_value END)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'calculated_host_listings_count' AS "column", (calculated_host_listings_count)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'calculated_host_listings_count_entire_homes' AS "column", (calculated_host_listings_count_entire_homes)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'calculated_host_listings_count_private_rooms' AS "column", (calculated_host_listings_count_private_rooms)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'calculated_host_listings_count_shared_rooms' AS "column", (calculated_host_listings_count_shared_rooms)::DOUBLE AS value FROM new_listings
    UNION ALL SELECT 'reviews_per_month' AS "column", (CASE WHEN isnan(reviews_per_month) THEN NULL ELSE reviews_per_month END)::DOUBLE AS value FROM new_listings
  ) GROUP BY 1
)
SELECT "column", tr.m AS train_mean, sc.m AS score_mean, tr.med AS train_median, sc.med AS score_median
FROM tr JOIN sc USING ("column")
