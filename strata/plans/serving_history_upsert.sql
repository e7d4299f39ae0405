-- Versions opened or closed after 2026-01-25 04:30 and up to 2026-02-15 replace the copy's rows of the same id.
WITH changes AS (
    SELECT DISTINCT * FROM (
SELECT product_id::BIGINT AS product_id, coalesce(title, '') AS title, coalesce(price, 0.0) AS price,
       coalesce(category, '') AS category, coalesce(description, '') AS description,
       coalesce(rating_rate, 0.0) AS rating_rate, coalesce(rating_count, 0)::BIGINT AS rating_count,
       date_trunc('second', stg_updated_at) AS stg_updated_at, scd_id,
       date_trunc('second', updated_at) AS updated_at, date_trunc('second', valid_from) AS valid_from,
       date_trunc('second', valid_to) AS valid_to
FROM product_history
    WHERE (valid_from > TIMESTAMPTZ '2026-01-25 04:30:00+00' AND valid_from <= TIMESTAMPTZ '2026-02-15 00:00:00+00')
       OR (valid_to > TIMESTAMPTZ '2026-01-25 04:30:00+00' AND valid_to <= TIMESTAMPTZ '2026-02-15 00:00:00+00'))
)
SELECT * FROM changes
UNION ALL
SELECT DISTINCT * FROM serving_history WHERE scd_id NOT IN (SELECT scd_id FROM changes)
