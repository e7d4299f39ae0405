SELECT product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at,
       md5(CAST(product_id AS VARCHAR) || '|2026-02-15 03:00:00') AS scd_id,
       TIMESTAMPTZ '2026-02-15 03:00:00+00' AS updated_at,
       TIMESTAMPTZ '2026-02-15 03:00:00+00' AS valid_from,
       CAST(NULL AS TIMESTAMPTZ) AS valid_to
FROM catalog_current
WHERE product_id IS NOT NULL
