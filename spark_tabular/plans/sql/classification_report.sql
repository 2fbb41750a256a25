WITH e AS (
  SELECT expensive AS y, 1.0 / (1.0 + exp(-least(greatest((-3.0e0 + 0.45e0 * accommodates + 0.3e0 * bedrooms - 0.1e0 * beds), -500.0), 500.0))) AS p, (0.1e0 + 0.08e0 * accommodates + 0.05e0 * bedrooms - 0.02e0 * beds) AS q
  FROM listings WHERE NOT (accommodates IS NULL OR bedrooms IS NULL OR isnan(bedrooms) OR beds IS NULL OR isnan(beds))
)
, c AS (
  SELECT sum(CASE WHEN y = 1 AND p > 0.5 THEN 1 ELSE 0 END)::DOUBLE AS tp,
         sum(CASE WHEN y = 0 AND p > 0.5 THEN 1 ELSE 0 END)::DOUBLE AS fp,
         sum(CASE WHEN y = 1 AND p <= 0.5 THEN 1 ELSE 0 END)::DOUBLE AS fn,
         sum(CASE WHEN y = 0 AND p <= 0.5 THEN 1 ELSE 0 END)::DOUBLE AS tn
  FROM e
), k AS (
  SELECT '0' AS label, coalesce(tn / nullif(tn + fn, 0), 0) AS pr, coalesce(tn / nullif(tn + fp, 0), 0) AS re, tn + fp AS support FROM c
  UNION ALL
  SELECT '1', coalesce(tp / nullif(tp + fp, 0), 0), coalesce(tp / nullif(tp + fn, 0), 0), tp + fn FROM c
), f AS (
  SELECT label, pr, re, coalesce(2 * pr * re / nullif(pr + re, 0), 0) AS f1, support FROM k
), t AS (SELECT sum(support) AS n FROM f)
SELECT label, pr AS precision, re AS recall, f1, support::BIGINT AS support FROM f
UNION ALL
SELECT 'accuracy', (tp + tn) / (tp + fp + fn + tn), (tp + tn) / (tp + fp + fn + tn), (tp + tn) / (tp + fp + fn + tn),
       (tp + fp + fn + tn)::BIGINT FROM c
UNION ALL
SELECT 'macro avg', avg(pr), avg(re), avg(f1), (SELECT n FROM t)::BIGINT FROM f
UNION ALL
SELECT 'weighted avg', sum(pr * support) / sum(support), sum(re * support) / sum(support), sum(f1 * support) / sum(support),
       sum(support)::BIGINT FROM f
