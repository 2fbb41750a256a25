SELECT * FROM listings
QUALIFY row_number() OVER (PARTITION BY id) = 1
