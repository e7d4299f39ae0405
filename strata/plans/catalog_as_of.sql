SELECT product_id, title, price, category, description, rating_rate, rating_count, valid_from
FROM (SELECT DISTINCT * FROM product_history) h
WHERE valid_from <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-02-01 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, scd_id DESC) = 1
