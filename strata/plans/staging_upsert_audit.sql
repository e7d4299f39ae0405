WITH day AS (SELECT * FROM (SELECT CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN id::INTEGER END AS product_id,
       title, price, category, description,
       rating.rate AS rating_rate,
       CASE WHEN rating.count BETWEEN -2147483648 AND 2147483647 THEN rating.count::INTEGER END AS rating_count,
       ingested_at, dt
FROM raw_products) r WHERE dt = '2026-02-15'),
surv AS (SELECT * FROM (SELECT dt, product_id, title, price, category, description, rating_rate, rating_count, ingested_at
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
WHERE rn = 1) s WHERE dt = '2026-02-15'),
m AS (
    SELECT s.product_id, bool_or(c.product_id IS NOT NULL) AS matched,
           bool_or(c.product_id IS NOT NULL AND NOT
               (s.title IS NOT DISTINCT FROM c.title AND s.price IS NOT DISTINCT FROM c.price
                AND s.category IS NOT DISTINCT FROM c.category
                AND s.description IS NOT DISTINCT FROM c.description
                AND s.rating_rate IS NOT DISTINCT FROM c.rating_rate
                AND s.rating_count IS NOT DISTINCT FROM c.rating_count)) AS differs
    FROM surv s LEFT JOIN (SELECT * FROM catalog_current WHERE product_id IS NOT NULL) c
      ON s.product_id = c.product_id
    GROUP BY s.product_id
)
SELECT '2026-02-15' AS ds,
       (SELECT count(*) FROM day WHERE product_id IS NULL) AS rejected,
       (SELECT count(*) FROM day WHERE product_id IS NOT NULL) - (SELECT count(*) FROM surv) AS duplicates_dropped,
       (SELECT count(*) FROM m WHERE NOT matched) AS inserted,
       (SELECT count(*) FROM m WHERE matched AND differs) AS updated,
       (SELECT count(*) FROM m WHERE matched AND NOT differs) AS touched,
       (SELECT count(*) FROM catalog_current c
         WHERE c.product_id IS NULL OR c.product_id NOT IN (SELECT product_id FROM surv)) AS untouched
