SELECT id,
  CASE
    WHEN (host_response_time IS NULL OR regexp_full_match(host_response_time, '\s*')) THEN 2.5
    WHEN host_response_time = 'within an hour' THEN 4.0
    WHEN host_response_time = 'within a few hours' THEN 3.0
    WHEN host_response_time = 'within a day' THEN 2.0
    WHEN host_response_time = 'a few days or more' THEN 1.0
    ELSE 2.5
  END AS host_response_time_score
FROM listings
