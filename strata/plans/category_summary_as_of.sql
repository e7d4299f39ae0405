-- Summary of the versions valid at 2026-02-01 00:00 UTC.
-- Means are exact: each double is taken as the decimal it prints as, scaled to
-- an integer of 1e-18 units (u_*), summed exactly, and rounded to cents with
-- integer division; DuckDB's decimal division would go through DOUBLE.
WITH g AS (
    SELECT category,
           count(*) AS product_count,
           min(price) AS min_price,
           max(price) AS max_price,
           sum(replace(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '.', '')::HUGEINT) AS u_price,
           count(price) AS n_price,
           sum(replace(CAST(CAST(CAST(rating_rate AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '.', '')::HUGEINT) AS u_rate,
           count(rating_rate) AS n_rate,
           sum(rating_count)::BIGINT AS total_ratings
    FROM (SELECT DISTINCT * FROM product_history WHERE valid_from <= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-02-01 00:00:00+00'))
    GROUP BY category
)
SELECT category,
       product_count,
       CASE WHEN n_price > 0 THEN (sign(u_price) * (((abs(u_price) * 100) // (n_price * 1000000000000000000::HUGEINT)) + CASE WHEN (2 * ((abs(u_price) * 100) % (n_price * 1000000000000000000::HUGEINT))) > (n_price * 1000000000000000000::HUGEINT) OR ((2 * ((abs(u_price) * 100) % (n_price * 1000000000000000000::HUGEINT))) = (n_price * 1000000000000000000::HUGEINT) AND ((abs(u_price) * 100) // (n_price * 1000000000000000000::HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0)::DOUBLE END AS avg_price,
       min_price,
       max_price,
       CASE WHEN n_rate > 0 THEN (sign(u_rate) * (((abs(u_rate) * 100) // (n_rate * 1000000000000000000::HUGEINT)) + CASE WHEN (2 * ((abs(u_rate) * 100) % (n_rate * 1000000000000000000::HUGEINT))) > (n_rate * 1000000000000000000::HUGEINT) OR ((2 * ((abs(u_rate) * 100) % (n_rate * 1000000000000000000::HUGEINT))) = (n_rate * 1000000000000000000::HUGEINT) AND ((abs(u_rate) * 100) // (n_rate * 1000000000000000000::HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0)::DOUBLE END AS avg_rating,
       total_ratings,
       TIMESTAMPTZ '2026-02-01 00:00:00+00' AS computed_at
FROM g
