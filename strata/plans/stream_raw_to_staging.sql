-- Final state: each product's row from its latest-arriving landing group.
WITH c AS (SELECT CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN id::INTEGER END AS product_id,
           title, price, category, description, rating.rate AS rating_rate,
           CASE WHEN rating.count BETWEEN -2147483648 AND 2147483647 THEN rating.count::INTEGER END AS rating_count,
           ingested_at, dt
    FROM raw_products),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY CAST(ingested_at AS TIMESTAMPTZ) DESC,
                   dt DESC, ingested_at DESC, price DESC NULLS LAST, title DESC NULLS LAST,
                   description DESC NULLS LAST, category DESC NULLS LAST, rating_rate DESC NULLS LAST,
                   rating_count DESC NULLS LAST) AS k
        FROM c WHERE product_id IS NOT NULL
    ) x WHERE k = 1
)
SELECT product_id::INTEGER AS product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at
FROM catalog_current
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM best)
UNION ALL
SELECT product_id, title, price, category, description, rating_rate, rating_count,
       CAST(ingested_at AS TIMESTAMPTZ) AS stg_updated_at
FROM best
