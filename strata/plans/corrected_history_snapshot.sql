-- Corrections requested before 2026-04-01 03:00 applied, then snapshotted then.
WITH h AS (SELECT DISTINCT * FROM product_history),
src AS (SELECT * EXCLUDE (src_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY stg_updated_at DESC, price DESC NULLS LAST,
               title DESC NULLS LAST, description DESC NULLS LAST, category DESC NULLS LAST,
               rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST) AS src_rank
    FROM (SELECT c.product_id, c.title, coalesce2 AS price, c.category, c.description, c.rating_rate,
       c.rating_count, c.stg_updated_at
FROM (SELECT c.*, CASE WHEN f.product_id IS NOT NULL THEN f.price ELSE c.price END AS coalesce2
      FROM catalog_current c LEFT JOIN (SELECT product_id, price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY requested_at DESC, fix_id DESC) AS k
        FROM price_corrections
        WHERE price IS NOT NULL AND requested_at < TIMESTAMPTZ '2026-04-01 03:00:00+00'
    ) x WHERE k = 1) f
        ON c.product_id = f.product_id) c
) st WHERE product_id IS NOT NULL) ranked WHERE src_rank = 1),
o AS (SELECT * EXCLUDE (o_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, scd_id DESC) AS o_rank
    FROM h WHERE valid_to IS NULL) latest WHERE o_rank = 1),
changed AS (SELECT s.product_id, o.scd_id FROM src s JOIN o ON s.product_id = o.product_id WHERE s.title IS DISTINCT FROM o.title OR s.price IS DISTINCT FROM o.price OR s.category IS DISTINCT FROM o.category OR s.rating_rate IS DISTINCT FROM o.rating_rate OR s.rating_count IS DISTINCT FROM o.rating_count),
opening AS (SELECT * FROM src WHERE product_id NOT IN (SELECT product_id FROM o)
                                  OR product_id IN (SELECT product_id FROM changed)),
new_history AS (
    SELECT product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at, scd_id, updated_at, valid_from,
           CASE WHEN valid_to IS NULL AND scd_id IN (SELECT scd_id FROM changed)
                THEN TIMESTAMPTZ '2026-04-01 03:00:00+00' ELSE valid_to END AS valid_to
    FROM h
    UNION ALL
    SELECT product_id::BIGINT, title, price, category, description, rating_rate, rating_count, stg_updated_at,
           md5(CAST(product_id AS VARCHAR) || '|2026-04-01 03:00:00') AS scd_id,
           TIMESTAMPTZ '2026-04-01 03:00:00+00' AS updated_at, TIMESTAMPTZ '2026-04-01 03:00:00+00' AS valid_from,
           CAST(NULL AS TIMESTAMPTZ) AS valid_to
    FROM opening
)
SELECT * FROM new_history
