WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt DESC) AS k
        FROM (SELECT dt, product_id, title, price, category, description, rating_rate, rating_count, ingested_at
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
WHERE rn = 1) s
    ) x WHERE k = 1
)
SELECT product_id::INTEGER AS product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at
FROM catalog_current c
WHERE c.product_id IS NULL OR c.product_id NOT IN (SELECT product_id FROM latest)
UNION ALL
SELECT product_id, title, price, category, description, rating_rate, rating_count,
       CAST(dt || ' 02:00:00+00' AS TIMESTAMPTZ) AS stg_updated_at
FROM latest
