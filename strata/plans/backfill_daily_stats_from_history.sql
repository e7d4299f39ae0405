-- Daily statistics from the versions valid at each day's end, 2026-01-01 to 2026-02-14.
-- Means are exact: each double is taken as the decimal it prints as, scaled to
-- an integer of 1e-18 units (u_*), summed exactly, and rounded to cents with
-- integer division; DuckDB's decimal division would go through DOUBLE.
WITH g AS (
    SELECT category, agg_date,
           count(*) AS product_count,
           min(price) AS min_price,
           max(price) AS max_price,
           sum(replace(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '.', '')::HUGEINT) AS u_price,
           count(price) AS n_price,
           sum(replace(CAST(CAST(CAST(rating_rate AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '.', '')::HUGEINT) AS u_rate,
           count(rating_rate) AS n_rate
    FROM (SELECT h.*, d.d::DATE AS agg_date
     FROM (SELECT DISTINCT * FROM product_history) h
     JOIN generate_series(DATE '2026-01-01', DATE '2026-02-14', INTERVAL 1 DAY) AS d(d)
       ON timezone('UTC', h.valid_from) <= d.d + INTERVAL '23:59:59'
      AND (h.valid_to IS NULL OR timezone('UTC', h.valid_to) > d.d + INTERVAL '23:59:59'))
    GROUP BY category, agg_date
)
SELECT category, agg_date,
       product_count,
       CASE WHEN n_price > 0 THEN (sign(u_price) * (((abs(u_price) * 100) // (n_price * 1000000000000000000::HUGEINT)) + CASE WHEN (2 * ((abs(u_price) * 100) % (n_price * 1000000000000000000::HUGEINT))) >= (n_price * 1000000000000000000::HUGEINT) THEN 1 ELSE 0 END) / 100.0)::DOUBLE END AS avg_price,
       min_price,
       max_price,
       CASE WHEN n_rate > 0 THEN (sign(u_rate) * (((abs(u_rate) * 100) // (n_rate * 1000000000000000000::HUGEINT)) + CASE WHEN (2 * ((abs(u_rate) * 100) % (n_rate * 1000000000000000000::HUGEINT))) >= (n_rate * 1000000000000000000::HUGEINT) THEN 1 ELSE 0 END) / 100.0)::DOUBLE END AS avg_rating
FROM g
