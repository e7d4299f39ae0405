-- Summary of the open versions in the refreshed serving copy, fill values included; ties half-even.
-- Means are exact, as in rebuild_category_summary.sql.
WITH refreshed AS (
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
),
g AS (
    SELECT category,
           count(*) AS product_count,
           min(price) AS min_price,
           max(price) AS max_price,
           sum(replace(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '.', '')::HUGEINT) AS u_price,
           count(price) AS n_price,
           sum(replace(CAST(CAST(CAST(rating_rate AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '.', '')::HUGEINT) AS u_rate,
           count(rating_rate) AS n_rate,
           sum(rating_count)::BIGINT AS total_ratings
    FROM refreshed WHERE valid_to IS NULL
    GROUP BY category
)
SELECT category,
       product_count,
       CASE WHEN n_price > 0 THEN (sign(u_price) * (((abs(u_price) * 100) // (n_price * 1000000000000000000::HUGEINT)) + CASE WHEN (2 * ((abs(u_price) * 100) % (n_price * 1000000000000000000::HUGEINT))) > (n_price * 1000000000000000000::HUGEINT) OR ((2 * ((abs(u_price) * 100) % (n_price * 1000000000000000000::HUGEINT))) = (n_price * 1000000000000000000::HUGEINT) AND ((abs(u_price) * 100) // (n_price * 1000000000000000000::HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0)::DOUBLE END AS avg_price,
       min_price,
       max_price,
       CASE WHEN n_rate > 0 THEN (sign(u_rate) * (((abs(u_rate) * 100) // (n_rate * 1000000000000000000::HUGEINT)) + CASE WHEN (2 * ((abs(u_rate) * 100) % (n_rate * 1000000000000000000::HUGEINT))) > (n_rate * 1000000000000000000::HUGEINT) OR ((2 * ((abs(u_rate) * 100) % (n_rate * 1000000000000000000::HUGEINT))) = (n_rate * 1000000000000000000::HUGEINT) AND ((abs(u_rate) * 100) // (n_rate * 1000000000000000000::HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0)::DOUBLE END AS avg_rating,
       total_ratings,
       TIMESTAMPTZ '2026-02-15 04:00:00+00' AS computed_at
FROM g
