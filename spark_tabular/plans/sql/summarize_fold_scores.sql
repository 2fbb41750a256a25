WITH e AS (
  SELECT (id % 10)::INTEGER AS fold, expensive AS y, 1.0 / (1.0 + exp(-least(greatest((-3.0e0 + 0.45e0 * accommodates + 0.3e0 * bedrooms - 0.1e0 * beds), -500.0), 500.0))) AS p
  FROM listings WHERE NOT (accommodates IS NULL OR bedrooms IS NULL OR isnan(bedrooms) OR beds IS NULL OR isnan(beds))
), r AS (
  SELECT fold, y, p, rank() OVER (PARTITION BY fold ORDER BY p)
         + (count(*) OVER (PARTITION BY fold, p) - 1) / 2.0 AS rk FROM e
), s AS (
  SELECT fold, count(*) AS n, sum(y) AS pos, count(*) - sum(y) AS neg, sum(CASE WHEN y = 1 THEN rk END) AS rsum
  FROM r GROUP BY fold
), a AS (
  SELECT fold, n, CASE WHEN pos = 0 OR neg = 0 THEN NULL ELSE (rsum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc
  FROM s
)
SELECT fold, n::BIGINT AS n, auc, avg(auc) OVER () AS mean_auc, stddev_pop(auc) OVER () AS std_auc
FROM a
