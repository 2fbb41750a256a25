SELECT id, CASE WHEN (accommodates IS NULL OR bedrooms IS NULL OR isnan(bedrooms) OR beds IS NULL OR isnan(beds)) THEN NULL ELSE (0.1e0 + 0.08e0 * accommodates + 0.05e0 * bedrooms - 0.02e0 * beds) END AS prediction
FROM listings
