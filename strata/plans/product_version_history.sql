-- Versions of product 7, numbered by start time.
SELECT product_id, row_number() OVER (ORDER BY valid_from, valid_to)::INTEGER AS version,
       price, valid_from, valid_to
FROM (SELECT DISTINCT * FROM product_history WHERE product_id = 7) v
