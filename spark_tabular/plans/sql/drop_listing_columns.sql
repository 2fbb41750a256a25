SELECT * EXCLUDE (host_id, property_type, has_availability, first_review, last_review, license)
FROM listings
