SELECT id, coalesce(CAST(date_diff('day', CASE WHEN regexp_full_match(host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(host_since AS DATE) END, DATE '2024-01-01') AS DOUBLE), 0.5) AS host_age
FROM listings
