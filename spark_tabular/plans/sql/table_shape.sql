SELECT 'listings' AS "table", count(*)::BIGINT AS rows, 55 AS columns FROM listings
UNION ALL SELECT 'new_listings', count(*)::BIGINT, 54 FROM new_listings
UNION ALL SELECT 'listing_scrapes', count(*)::BIGINT, 57 FROM listing_scrapes
