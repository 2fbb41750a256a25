SELECT id, CASE WHEN amenities IS NULL THEN 0 ELSE json_array_length(amenities) END::BIGINT AS amenities
FROM listings
