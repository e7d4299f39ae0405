WITH ids AS (
    SELECT id AS product_id, dt FROM raw_products WHERE id BETWEEN -2147483648 AND 2147483647
), known AS (
    SELECT product_id FROM catalog_current WHERE product_id IS NOT NULL
    UNION SELECT product_id FROM ids
), last_seen AS (
    SELECT product_id, max(dt) AS last_seen_dt FROM ids GROUP BY product_id
), days AS (SELECT DISTINCT dt FROM raw_products WHERE dt IS NOT NULL)
SELECT k.product_id, l.last_seen_dt,
       (SELECT count(*) FROM days WHERE l.last_seen_dt IS NULL OR days.dt > l.last_seen_dt) AS days_absent
FROM known k LEFT JOIN last_seen l ON k.product_id = l.product_id
WHERE l.last_seen_dt IS NULL OR l.last_seen_dt <> (SELECT max(dt) FROM days)
