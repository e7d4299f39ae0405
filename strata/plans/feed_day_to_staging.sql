-- Feed day 2026-04-01 landed, then cast, deduplicated and upserted at 02:00 UTC.
-- Numbers sent as JSON strings are read as numbers; other mismatches give NULL;
-- only bodies that are JSON arrays of objects yield rows, one per element.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ds, page ORDER BY fetched_at DESC, batch_id DESC) AS k
        FROM feed_batches WHERE ds = '2026-04-01' AND status = 200
    ) x WHERE k = 1 AND CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN
             CASE WHEN json_type(body) = 'ARRAY'
                  THEN len(list_filter(json_type(body, '$[*]'), lambda t: t <> 'OBJECT')) = 0
                  ELSE false END
         ELSE false END
),
e AS (SELECT unnest(from_json(body, '["JSON"]')) AS el FROM latest),
landed AS (
    SELECT TRY_CAST(json_extract_string(el, '$.id') AS BIGINT) AS id,
       json_extract_string(el, '$.title') AS title,
       TRY_CAST(json_extract_string(el, '$.price') AS DOUBLE) AS price,
       json_extract_string(el, '$.description') AS description,
       json_extract_string(el, '$.category') AS category,
       json_extract_string(el, '$.image') AS image,
       CASE WHEN json_type(el, '$.rating') = 'OBJECT' THEN
            struct_pack(rate := TRY_CAST(json_extract_string(el, '$.rating.rate') AS DOUBLE),
                        count := TRY_CAST(json_extract_string(el, '$.rating.count') AS BIGINT)) END AS rating,
           json_extract_string(el, '$.badge') AS badge,
           '2026-04-01T01:00:00.000000+00:00' AS ingested_at,
           '2026-04-01' AS dt
    FROM e
),
c AS (
    SELECT CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN id::INTEGER END AS product_id,
           title, price, category, description, rating.rate AS rating_rate,
           CASE WHEN rating.count BETWEEN -2147483648 AND 2147483647 THEN rating.count::INTEGER END AS rating_count,
           ingested_at
    FROM landed
),
day AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY CAST(ingested_at AS TIMESTAMPTZ) DESC, ingested_at DESC, price DESC NULLS LAST,
                 title DESC NULLS LAST, description DESC NULLS LAST, category DESC NULLS LAST,
                 rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST) AS k
        FROM c WHERE product_id IS NOT NULL
    ) x WHERE k = 1
)
SELECT product_id::INTEGER AS product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at
FROM catalog_current
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM day)
UNION ALL
SELECT product_id, title, price, category, description, rating_rate, rating_count,
       TIMESTAMPTZ '2026-04-01 02:00:00+00' AS stg_updated_at
FROM day
