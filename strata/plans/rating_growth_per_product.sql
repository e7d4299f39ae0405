WITH s AS (SELECT dt, product_id, title, price, category, description, rating_rate, rating_count, ingested_at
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
WHERE rn = 1),
b AS (SELECT product_id, min(dt) AS first_dt, max(dt) AS last_dt FROM s GROUP BY product_id)
SELECT b.product_id, b.first_dt, b.last_dt, f.rating_count AS first_count, l.rating_count AS last_count,
       l.rating_count::BIGINT - f.rating_count::BIGINT AS growth
FROM b JOIN s f ON f.product_id = b.product_id AND f.dt = b.first_dt
       JOIN s l ON l.product_id = b.product_id AND l.dt = b.last_dt
