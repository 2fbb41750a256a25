SELECT id,
  CASE
    WHEN (room_type IS NULL OR regexp_full_match(room_type, '\s*')) THEN 0.5
    WHEN room_type = 'Entire home/apt' THEN 3.0
    WHEN room_type = 'Private room' THEN 2.0
    WHEN room_type = 'Hotel room' THEN 2.0
    WHEN room_type = 'Shared room' THEN 1.0
    ELSE 2.0
  END AS room_type_score
FROM listings
