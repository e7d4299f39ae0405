-- Serving history: unsigned ids and counts as BIGINT, NULLs filled, whole seconds.
SELECT product_id::BIGINT AS product_id, coalesce(title, '') AS title, coalesce(price, 0.0) AS price,
       coalesce(category, '') AS category, coalesce(description, '') AS description,
       coalesce(rating_rate, 0.0) AS rating_rate, coalesce(rating_count, 0)::BIGINT AS rating_count,
       date_trunc('second', stg_updated_at) AS stg_updated_at, scd_id,
       date_trunc('second', updated_at) AS updated_at, date_trunc('second', valid_from) AS valid_from,
       date_trunc('second', valid_to) AS valid_to
FROM product_history
