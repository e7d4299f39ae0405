-- Open versions of products that none of the 7 latest landed days has end at 2026-04-01 03:00 UTC.
SELECT DISTINCT product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at, scd_id, updated_at, valid_from,
       CASE WHEN valid_to IS NULL AND product_id NOT IN (
                SELECT id FROM raw_products WHERE id IS NOT NULL AND dt IN (SELECT DISTINCT dt FROM raw_products ORDER BY dt DESC LIMIT 7))
            THEN TIMESTAMPTZ '2026-04-01 03:00:00+00' ELSE valid_to END AS valid_to
FROM product_history
