-- For every correction the first later feed row of its product is looked up; a correction
-- counts unless another one was requested in between.
WITH loads AS (
    SELECT id AS product_id, dt, price, CAST(dt || ' 02:00:00+00' AS TIMESTAMPTZ) AS at
    FROM raw_products WHERE id BETWEEN -2147483648 AND 2147483647
    QUALIFY row_number() OVER (PARTITION BY dt, id ORDER BY CAST(ingested_at AS TIMESTAMPTZ) DESC, ingested_at DESC, price DESC NULLS LAST) = 1
),
fixes AS (SELECT * FROM price_corrections WHERE price IS NOT NULL)
SELECT f.fix_id, f.product_id, f.requested_at, f.price AS corrected_price, l.dt AS overwritten_dt, l.price AS feed_price
FROM fixes f JOIN loads l ON l.product_id = f.product_id AND l.at > f.requested_at AND l.price IS DISTINCT FROM f.price
WHERE NOT EXISTS (SELECT 1 FROM loads o WHERE o.product_id = f.product_id AND o.at > f.requested_at AND o.at < l.at)
  AND NOT EXISTS (SELECT 1 FROM fixes o WHERE o.product_id = f.product_id AND o.requested_at < l.at
                  AND (o.requested_at, o.fix_id) > (f.requested_at, f.fix_id))
