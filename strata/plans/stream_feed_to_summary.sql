-- The earliest parsing successful fetch of each page lands; the latest-fetched row of a product replaces
-- its staging row; staging is summarised. Means are exact: each double is taken as the decimal it prints
-- as, scaled to an integer of 1e-18 units (u_*), and rounded half-even to cents with integer division.
WITH first_fetch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ds, page ORDER BY fetched_at, batch_id) AS k
        FROM feed_batches WHERE CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN
             CASE WHEN json_type(body) = 'ARRAY'
                  THEN len(list_filter(json_type(body, '$[*]'), lambda t: t <> 'OBJECT')) = 0
                  ELSE false END
         ELSE false END
    ) x WHERE k = 1
),
e AS (SELECT ds, fetched_at, unnest(from_json(body, '["JSON"]')) AS el FROM first_fetch),
landed AS (
    SELECT TRY_CAST(json_extract_string(el, '$.id') AS BIGINT) AS id, json_extract_string(el, '$.title') AS title,
           TRY_CAST(json_extract_string(el, '$.price') AS DOUBLE) AS price, json_extract_string(el, '$.description') AS description,
           json_extract_string(el, '$.category') AS category,
           CASE WHEN json_type(el, '$.rating') = 'OBJECT' THEN TRY_CAST(json_extract_string(el, '$.rating.rate') AS DOUBLE) END AS rating_rate,
           CASE WHEN json_type(el, '$.rating') = 'OBJECT' THEN TRY_CAST(json_extract_string(el, '$.rating.count') AS INTEGER) END AS rating_count,
           fetched_at, ds
    FROM e
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, ds DESC, price DESC NULLS LAST, title DESC NULLS LAST,
                   description DESC NULLS LAST, category DESC NULLS LAST, rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST) AS k
        FROM landed WHERE id BETWEEN -2147483648 AND 2147483647
    ) x WHERE k = 1
),
unchanged AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY stg_updated_at DESC NULLS LAST, price DESC NULLS LAST,
                   title DESC NULLS LAST, description DESC NULLS LAST, category DESC NULLS LAST, rating_rate DESC NULLS LAST,
                   rating_count DESC NULLS LAST) AS k
        FROM catalog_current WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM latest)
    ) x WHERE k = 1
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
    FROM (SELECT category, price, rating_rate, rating_count FROM latest
          UNION ALL SELECT category, price, rating_rate, rating_count FROM unchanged)
    GROUP BY category
)
SELECT category,
       product_count,
       CASE WHEN n_price > 0 THEN (sign(u_price) * (((abs(u_price) * 100) // (n_price * 1000000000000000000::HUGEINT)) + CASE WHEN (2 * ((abs(u_price) * 100) % (n_price * 1000000000000000000::HUGEINT))) > (n_price * 1000000000000000000::HUGEINT) OR ((2 * ((abs(u_price) * 100) % (n_price * 1000000000000000000::HUGEINT))) = (n_price * 1000000000000000000::HUGEINT) AND ((abs(u_price) * 100) // (n_price * 1000000000000000000::HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0)::DOUBLE END AS avg_price,
       min_price,
       max_price,
       CASE WHEN n_rate > 0 THEN (sign(u_rate) * (((abs(u_rate) * 100) // (n_rate * 1000000000000000000::HUGEINT)) + CASE WHEN (2 * ((abs(u_rate) * 100) % (n_rate * 1000000000000000000::HUGEINT))) > (n_rate * 1000000000000000000::HUGEINT) OR ((2 * ((abs(u_rate) * 100) % (n_rate * 1000000000000000000::HUGEINT))) = (n_rate * 1000000000000000000::HUGEINT) AND ((abs(u_rate) * 100) // (n_rate * 1000000000000000000::HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0)::DOUBLE END AS avg_rating,
       total_ratings,
       (SELECT date_trunc('second', max(fetched_at)) FROM landed) AS computed_at
FROM g
