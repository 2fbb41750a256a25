WITH e AS (
  SELECT expensive AS y, 1.0 / (1.0 + exp(-least(greatest((-3.0e0 + 0.45e0 * accommodates + 0.3e0 * bedrooms - 0.1e0 * beds), -500.0), 500.0))) AS p, (0.1e0 + 0.08e0 * accommodates + 0.05e0 * bedrooms - 0.02e0 * beds) AS q
  FROM listings WHERE NOT (accommodates IS NULL OR bedrooms IS NULL OR isnan(bedrooms) OR beds IS NULL OR isnan(beds))
)
, r AS (
  SELECT y, p, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS rk FROM e
), s AS (
  SELECT count(*) AS n, sum(y) AS pos, count(*) - sum(y) AS neg,
         sum(CASE WHEN y = 1 THEN rk END) AS rsum,
         sum(CASE WHEN y = 1 AND p > 0.5 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN y = 0 AND p <= 0.5 THEN 1 ELSE 0 END) AS tn
  FROM r
)
SELECT n::BIGINT AS n,
  CASE WHEN pos = 0 OR neg = 0 THEN NULL ELSE (rsum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc,
  CASE WHEN pos = 0 OR neg = 0 THEN NULL ELSE (tp / pos + tn / neg) / 2.0 END AS auc_hard
FROM s
