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
days AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM raw_products WHERE dt IS NOT NULL))
SELECT d.dt, d.prev_dt,
       (SELECT count(*) FROM s c WHERE c.dt = d.dt
          AND NOT EXISTS (SELECT 1 FROM s p WHERE p.dt = d.prev_dt AND p.product_id = c.product_id)) AS added,
       (SELECT count(*) FROM s p WHERE p.dt = d.prev_dt
          AND NOT EXISTS (SELECT 1 FROM s c WHERE c.dt = d.dt AND p.product_id = c.product_id)) AS removed,
       (SELECT count(*) FROM s c JOIN s p ON p.dt = d.prev_dt AND c.dt = d.dt AND p.product_id = c.product_id
          WHERE c.title IS DISTINCT FROM p.title OR c.price IS DISTINCT FROM p.price
             OR c.category IS DISTINCT FROM p.category OR c.rating_rate IS DISTINCT FROM p.rating_rate
             OR c.rating_count IS DISTINCT FROM p.rating_count) AS changed,
       (SELECT count(*) FROM s c JOIN s p ON p.dt = d.prev_dt AND c.dt = d.dt AND p.product_id = c.product_id
          WHERE NOT (c.title IS DISTINCT FROM p.title OR c.price IS DISTINCT FROM p.price
             OR c.category IS DISTINCT FROM p.category OR c.rating_rate IS DISTINCT FROM p.rating_rate
             OR c.rating_count IS DISTINCT FROM p.rating_count)) AS unchanged
FROM days d WHERE d.prev_dt IS NOT NULL
