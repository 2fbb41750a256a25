SELECT id,
  coalesce(CASE WHEN isnan(bedrooms) THEN NULL ELSE bedrooms END, 0.0::DOUBLE) AS bedrooms,
  coalesce(CASE WHEN isnan(beds) THEN NULL ELSE beds END, 0.0::DOUBLE) AS beds,
  coalesce(CASE WHEN isnan(reviews_per_month) THEN NULL ELSE reviews_per_month END, 0.0::DOUBLE) AS reviews_per_month,
  coalesce(CASE WHEN isnan(minimum_minimum_nights) THEN NULL ELSE minimum_minimum_nights END, 0.0::DOUBLE) AS minimum_minimum_nights,
  coalesce(CASE WHEN isnan(minimum_maximum_nights) THEN NULL ELSE minimum_maximum_nights END, 0.0::DOUBLE) AS minimum_maximum_nights,
  coalesce(CASE WHEN isnan(minimum_nights_avg_ntm) THEN NULL ELSE minimum_nights_avg_ntm END, 0.0::DOUBLE) AS minimum_nights_avg_ntm,
  coalesce(calculated_host_listings_count, 0::BIGINT) AS calculated_host_listings_count,
  coalesce(minimum_nights, 0::BIGINT) AS minimum_nights,
  coalesce(host_identity_verified, 'f') AS host_identity_verified
FROM listings
