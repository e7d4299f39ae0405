-- A version returning to a price an earlier version (not the previous one) held.
SELECT v.product_id, v.valid_from AS reverted_at, v.price,
       (SELECT min(e.valid_from) FROM (SELECT DISTINCT * FROM product_history) e
         WHERE e.product_id = v.product_id AND e.price = v.price) AS first_held_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS n,
            lag(price) OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS prev_price,
            lag(category) OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS prev_category
     FROM (SELECT DISTINCT * FROM product_history) h) v
WHERE v.price IS NOT NULL AND n > 1 AND v.price IS DISTINCT FROM prev_price
  AND EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM product_history) e
              WHERE e.product_id = v.product_id AND e.price = v.price AND e.valid_from < v.valid_from)
