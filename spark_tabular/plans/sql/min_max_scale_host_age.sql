WITH a AS (SELECT id, coalesce(CAST(date_diff('day', CASE WHEN regexp_full_match(host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(host_since AS DATE) END, DATE '2024-01-01') AS DOUBLE), 0.5) AS x FROM listings),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM a)
SELECT id, CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS host_since_scaled
FROM a, b
