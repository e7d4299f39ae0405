-- For every landed day, staging is built twice from all rows up to that day: from all of them
-- (restated) and from those landed by the day's end (published). Means are exact: each double is
-- taken as the decimal it prints as, in integer units of 1e-18, and rounded half-up to cents.
WITH days AS (SELECT DISTINCT dt AS d FROM raw_products WHERE dt IS NOT NULL),
views AS (SELECT d, unnest([true, false]) AS restated FROM days),
cast_rows AS (
    SELECT CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN id::INTEGER END AS product_id, title, price, category,
           description, rating.rate AS rating_rate, rating.count AS rating_count, ingested_at, dt,
           CAST(ingested_at AS TIMESTAMPTZ) AS landed
    FROM raw_products
),
latest AS (
    SELECT * FROM (
        SELECT d, restated, r.*, row_number() OVER (PARTITION BY d, restated, product_id ORDER BY dt DESC, landed DESC NULLS LAST,
                   ingested_at DESC NULLS LAST, price DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST,
                   category DESC NULLS LAST, rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST) AS k
        FROM views JOIN cast_rows r ON r.dt <= d
        WHERE product_id IS NOT NULL AND (restated OR landed < CAST(d || ' 00:00:00+00' AS TIMESTAMPTZ) + INTERVAL 24 HOUR)
    ) x WHERE k = 1
),
staging AS (
    SELECT d, restated, category, price, rating_rate FROM latest
    UNION ALL
    SELECT v.d, v.restated, c.category, c.price, c.rating_rate
    FROM views v CROSS JOIN catalog_current c
    LEFT JOIN latest l ON l.d = v.d AND l.restated = v.restated AND l.product_id = c.product_id
    WHERE l.product_id IS NULL
),
sums AS (
    SELECT d, restated, category, count(*) AS n, count(price) AS n_price, count(rating_rate) AS n_rate,
           sum(replace(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '.', '')::HUGEINT) AS u_price,
           sum(replace(CAST(CAST(CAST(rating_rate AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '.', '')::HUGEINT) AS u_rate
    FROM staging GROUP BY ALL
),
stats AS (
    SELECT d, restated, category, n,
           CASE WHEN n_price > 0 THEN sign(u_price) * ((abs(u_price) * 200 + n_price * 1000000000000000000::HUGEINT)
                // (n_price * 2000000000000000000::HUGEINT)) / 100.0 END AS avg_price,
           CASE WHEN n_rate > 0 THEN sign(u_rate) * ((abs(u_rate) * 200 + n_rate * 1000000000000000000::HUGEINT)
                // (n_rate * 2000000000000000000::HUGEINT)) / 100.0 END AS avg_rating
    FROM sums
)
SELECT coalesce(p.category, r.category) AS category, CAST(coalesce(p.d, r.d) AS DATE) AS agg_date,
       p.n AS published_count, r.n AS restated_count, p.avg_price::DOUBLE AS published_avg_price,
       r.avg_price::DOUBLE AS restated_avg_price, p.avg_rating::DOUBLE AS published_avg_rating, r.avg_rating::DOUBLE AS restated_avg_rating
FROM (SELECT * FROM stats WHERE NOT restated) p
FULL JOIN (SELECT * FROM stats WHERE restated) r ON p.d = r.d AND coalesce(p.category, chr(1)) = coalesce(r.category, chr(1))
WHERE p.n IS DISTINCT FROM r.n OR p.avg_price IS DISTINCT FROM r.avg_price OR p.avg_rating IS DISTINCT FROM r.avg_rating
