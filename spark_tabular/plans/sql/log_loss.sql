WITH e AS (
  SELECT expensive AS y, 1.0 / (1.0 + exp(-least(greatest((-3.0e0 + 0.45e0 * accommodates + 0.3e0 * bedrooms - 0.1e0 * beds), -500.0), 500.0))) AS p, (0.1e0 + 0.08e0 * accommodates + 0.05e0 * bedrooms - 0.02e0 * beds) AS q
  FROM listings WHERE NOT (accommodates IS NULL OR bedrooms IS NULL OR isnan(bedrooms) OR beds IS NULL OR isnan(beds))
)
SELECT count(*)::BIGINT AS n, -avg(y * CASE WHEN p = 0 THEN 0.0 ELSE ln(p) END + (1 - y) * CASE WHEN 1 - p = 0 THEN 0.0 ELSE ln(1 - p) END) AS log_loss
FROM e
