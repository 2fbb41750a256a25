SELECT *
FROM listings
WHERE id IS NOT NULL
  AND name IS NOT NULL
  AND host_id IS NOT NULL
  AND host_since IS NOT NULL
  AND host_response_time IS NOT NULL
  AND host_response_rate IS NOT NULL
  AND host_acceptance_rate IS NOT NULL
  AND host_is_superhost IS NOT NULL
  AND host_listings_count IS NOT NULL
  AND host_total_listings_count IS NOT NULL
  AND host_verifications IS NOT NULL
  AND host_has_profile_pic IS NOT NULL
  AND host_identity_verified IS NOT NULL
  AND latitude IS NOT NULL
  AND longitude IS NOT NULL
  AND property_type IS NOT NULL
  AND room_type IS NOT NULL
  AND accommodates IS NOT NULL
  AND bathrooms_text IS NOT NULL
  AND bedrooms IS NOT NULL
  AND beds IS NOT NULL
  AND amenities IS NOT NULL
  AND minimum_nights IS NOT NULL
  AND maximum_nights IS NOT NULL
  AND minimum_minimum_nights IS NOT NULL
  AND maximum_minimum_nights IS NOT NULL
  AND minimum_maximum_nights IS NOT NULL
  AND maximum_maximum_nights IS NOT NULL
  AND minimum_nights_avg_ntm IS NOT NULL
  AND maximum_nights_avg_ntm IS NOT NULL
  AND has_availability IS NOT NULL
  AND availability_30 IS NOT NULL
  AND availability_60 IS NOT NULL
  AND availability_90 IS NOT NULL
  AND availability_365 IS NOT NULL
  AND number_of_reviews IS NOT NULL
  AND number_of_reviews_ltm IS NOT NULL
  AND number_of_reviews_l30d IS NOT NULL
  AND first_review IS NOT NULL
  AND last_review IS NOT NULL
  AND review_scores_rating IS NOT NULL
  AND review_scores_accuracy IS NOT NULL
  AND review_scores_cleanliness IS NOT NULL
  AND review_scores_checkin IS NOT NULL
  AND review_scores_communication IS NOT NULL
  AND review_scores_location IS NOT NULL
  AND review_scores_value IS NOT NULL
  AND license IS NOT NULL
  AND instant_bookable IS NOT NULL
  AND calculated_host_listings_count IS NOT NULL
  AND calculated_host_listings_count_entire_homes IS NOT NULL
  AND calculated_host_listings_count_private_rooms IS NOT NULL
  AND calculated_host_listings_count_shared_rooms IS NOT NULL
  AND reviews_per_month IS NOT NULL
  AND expensive IS NOT NULL
  AND NOT isnan(latitude)
  AND NOT isnan(longitude)
  AND NOT isnan(bedrooms)
  AND NOT isnan(beds)
  AND NOT isnan(minimum_minimum_nights)
  AND NOT isnan(maximum_minimum_nights)
  AND NOT isnan(minimum_maximum_nights)
  AND NOT isnan(maximum_maximum_nights)
  AND NOT isnan(minimum_nights_avg_ntm)
  AND NOT isnan(maximum_nights_avg_ntm)
  AND NOT isnan(review_scores_rating)
  AND NOT isnan(review_scores_accuracy)
  AND NOT isnan(review_scores_cleanliness)
  AND NOT isnan(review_scores_checkin)
  AND NOT isnan(review_scores_communication)
  AND NOT isnan(review_scores_location)
  AND NOT isnan(review_scores_value)
  AND NOT isnan(reviews_per_month)
