-- Day 2026-02-15: staging at 02:00, snapshot at 03:00, summary at 04:00 UTC.
-- Means are exact: each double is taken as the decimal it prints as, scaled to
-- an integer of 1e-18 units (u_*), summed exactly, and rounded to cents with
-- integer division; DuckDB's decimal division would go through DOUBLE.
WITH h AS (SELECT DISTINCT * FROM product_history),
src AS (SELECT * EXCLUDE (src_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY stg_updated_at DESC, price DESC NULLS LAST,
               title DESC NULLS LAST, description DESC NULLS LAST, category DESC NULLS LAST,
               rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST) AS src_rank
    FROM (WITH day AS (
    SELECT * FROM (SELECT dt, product_id, title, price, category, description, rating_rate, rating_count, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, product_id ORDER BY CAST(ingested_at AS TIMESTAMPTZ) DESC, ingested_at DESC, price DESC NULLS LAST,
                 title DESC NULLS LAST, description DESC NULLS LAST, category DESC NULLS LAST,
                 rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST) AS rn
    FROM (SELECT CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN id::INTEGER END AS product_id,
       title, price, category, description,
       rating.rate AS rating_rate,
       CASE WHEN rating.count BETWEEN -2147483648 AND 2147483647 THEN rating.count::INTEGER END AS rating_count,
       ingested_at, dt
FROM raw_products) c
    WHERE product_id IS NOT NULL
) s
WHERE rn = 1) d WHERE dt = '2026-02-15'
)
SELECT product_id::INTEGER AS product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at
FROM catalog_current c
WHERE c.product_id IS NULL OR c.product_id NOT IN (SELECT product_id FROM day)
UNION ALL
SELECT product_id, title, price, category, description, rating_rate, rating_count,
       TIMESTAMPTZ '2026-02-15 02:00:00+00' AS stg_updated_at
FROM day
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
                THEN TIMESTAMPTZ '2026-02-15 03:00:00+00' ELSE valid_to END AS valid_to
    FROM h
    UNION ALL
    SELECT product_id::BIGINT, title, price, category, description, rating_rate, rating_count, stg_updated_at,
           md5(CAST(product_id AS VARCHAR) || '|2026-02-15 03:00:00') AS scd_id,
           TIMESTAMPTZ '2026-02-15 03:00:00+00' AS updated_at, TIMESTAMPTZ '2026-02-15 03:00:00+00' AS valid_from,
           CAST(NULL AS TIMESTAMPTZ) AS valid_to
    FROM opening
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
    FROM (SELECT DISTINCT * FROM new_history WHERE valid_to IS NULL) hv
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
