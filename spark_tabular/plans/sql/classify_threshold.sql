SELECT id, CASE WHEN (accommodates IS NULL OR bedrooms IS NULL OR isnan(bedrooms) OR beds IS NULL OR isnan(beds)) THEN NULL WHEN 1.0 / (1.0 + exp(-least(greatest((-3.0e0 + 0.45e0 * accommodates + 0.3e0 * bedrooms - 0.1e0 * beds), -500.0), 500.0))) > 0.5 THEN 1 ELSE 0 END AS prediction
FROM listings
