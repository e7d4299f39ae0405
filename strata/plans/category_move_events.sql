SELECT product_id, valid_from AS moved_at, prev_category AS old_category, category AS new_category
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS n,
            lag(price) OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS prev_price,
            lag(category) OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS prev_category
     FROM (SELECT DISTINCT * FROM product_history) h) v
WHERE n > 1 AND category IS DISTINCT FROM prev_category
