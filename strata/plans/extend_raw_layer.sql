-- The stored raw days, with NULL for the member they lack, and every feed day landed at
-- 01:00 UTC from the latest successful fetch of each page.
WITH latest AS (
    SELECT * FROM feed_batches WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY ds, page ORDER BY fetched_at DESC, batch_id DESC) = 1
),
arrays AS (
    SELECT ds, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]') END END AS elements
    FROM latest
),
landed AS (
    SELECT ds, unnest(elements) AS el FROM arrays
    WHERE len(list_filter(elements, lambda e: json_type(e) <> 'OBJECT')) = 0
)
SELECT id, title, price, description, category, image, rating, NULL AS badge, ingested_at, dt
FROM raw_products WHERE dt NOT IN (SELECT ds FROM feed_batches)
UNION ALL
SELECT TRY_CAST(el->>'$.id' AS BIGINT), el->>'$.title', TRY_CAST(el->>'$.price' AS DOUBLE), el->>'$.description',
       el->>'$.category', el->>'$.image',
       CASE WHEN json_type(el, '$.rating') = 'OBJECT' THEN
            struct_pack(rate := TRY_CAST(el->>'$.rating.rate' AS DOUBLE), count := TRY_CAST(el->>'$.rating.count' AS BIGINT)) END,
       el->>'$.badge', ds || 'T01:00:00.000000+00:00', ds
FROM landed
