-- Every raw row of 2026-02-15, unchanged.
SELECT * FROM raw_products WHERE dt = '2026-02-15'
