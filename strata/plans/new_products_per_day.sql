WITH ids AS (
    SELECT id AS product_id, dt FROM raw_products WHERE id BETWEEN -2147483648 AND 2147483647
), first_seen AS (
    SELECT product_id, min(dt) AS dt FROM ids GROUP BY product_id
)
SELECT d.dt, count(f.product_id) AS new_products
FROM (SELECT DISTINCT dt FROM raw_products) d
LEFT JOIN first_seen f
  ON f.dt = d.dt
 AND f.product_id NOT IN (SELECT product_id FROM catalog_current WHERE product_id IS NOT NULL)
GROUP BY d.dt
