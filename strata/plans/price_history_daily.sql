SELECT h.product_id, d.d::DATE AS day, h.price, h.category, h.scd_id
FROM (SELECT DISTINCT * FROM product_history) h
JOIN generate_series(DATE '2026-01-01', DATE '2026-02-14', INTERVAL 1 DAY) AS d(d)
  ON timezone('UTC', h.valid_from) <= d.d + INTERVAL '23:59:59'
 AND (h.valid_to IS NULL OR timezone('UTC', h.valid_to) > d.d + INTERVAL '23:59:59')
QUALIFY row_number() OVER (PARTITION BY product_id, d.d ORDER BY valid_from DESC, scd_id DESC) = 1
