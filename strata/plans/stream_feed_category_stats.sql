-- Final state of the stream: per landed day and category, statistics of that day's surviving product rows.
-- Means are exact: each double is taken as the decimal it prints as, scaled to
-- an integer of 1e-18 units (u_*), summed exactly, and rounded to cents with
-- integer division; DuckDB's decimal division would go through DOUBLE.
WITH g AS (
    SELECT dt, category,
           count(*) AS product_count,
           min(price) AS min_price,
           max(price) AS max_price,
           sum(replace(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '.', '')::HUGEINT) AS u_price,
           count(price) AS n_price,
           sum(replace(CAST(CAST(CAST(rating_rate AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '.', '')::HUGEINT) AS u_rate,
           count(rating_rate) AS n_rate
    FROM (SELECT * FROM (
        SELECT dt, product_id, title, price, category, description, rating_rate, rating_count, ingested_at,
               row_number() OVER (PARTITION BY dt, product_id
                                  ORDER BY CAST(ingested_at AS TIMESTAMPTZ) DESC, ingested_at DESC,
                                           price DESC NULLS LAST, title DESC NULLS LAST,
                                           description DESC NULLS LAST, category DESC NULLS LAST,
                                           rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST) AS rn
        FROM (SELECT CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN id::INTEGER END AS product_id,
                     title, price, category, description, rating.rate AS rating_rate,
                     CASE WHEN rating.count BETWEEN -2147483648 AND 2147483647 THEN rating.count::INTEGER END
                         AS rating_count,
                     ingested_at, dt
              FROM raw_products) c
        WHERE product_id IS NOT NULL) s
     WHERE rn = 1)
    GROUP BY dt, category
)
SELECT dt, category,
       product_count,
       CASE WHEN n_price > 0 THEN (sign(u_price) * (((abs(u_price) * 100) // (n_price * 1000000000000000000::HUGEINT)) + CASE WHEN (2 * ((abs(u_price) * 100) % (n_price * 1000000000000000000::HUGEINT))) >= (n_price * 1000000000000000000::HUGEINT) THEN 1 ELSE 0 END) / 100.0)::DOUBLE END AS avg_price,
       min_price,
       max_price,
       CASE WHEN n_rate > 0 THEN (sign(u_rate) * (((abs(u_rate) * 100) // (n_rate * 1000000000000000000::HUGEINT)) + CASE WHEN (2 * ((abs(u_rate) * 100) % (n_rate * 1000000000000000000::HUGEINT))) >= (n_rate * 1000000000000000000::HUGEINT) THEN 1 ELSE 0 END) / 100.0)::DOUBLE END AS avg_rating
FROM g
