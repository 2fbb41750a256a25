SELECT listing_id, scrape_id, scraped_at, * EXCLUDE (listing_id, scrape_id, scraped_at, ingested_at)
FROM listing_scrapes
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, scrape_id DESC) = 1
