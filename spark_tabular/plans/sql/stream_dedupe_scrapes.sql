SELECT * FROM listing_scrapes
QUALIFY row_number() OVER (PARTITION BY scrape_id) = 1
