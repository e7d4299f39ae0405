SELECT c.product_id, c.title, coalesce2 AS price, c.category, c.description, c.rating_rate,
       c.rating_count, c.stg_updated_at
FROM (SELECT c.*, CASE WHEN f.product_id IS NOT NULL THEN f.price ELSE c.price END AS coalesce2
      FROM catalog_current c LEFT JOIN (SELECT product_id, price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY requested_at DESC, fix_id DESC) AS k
        FROM price_corrections
        WHERE price IS NOT NULL AND requested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    ) x WHERE k = 1) f
        ON c.product_id = f.product_id) c
