-- Numbers sent as JSON strings are read as numbers; other mismatches give NULL;
-- only bodies that are JSON arrays of objects yield rows, one per element.
WITH ok AS (SELECT * FROM feed_batches WHERE CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN
             CASE WHEN json_type(body) = 'ARRAY'
                  THEN len(list_filter(json_type(body, '$[*]'), lambda t: t <> 'OBJECT')) = 0
                  ELSE false END
         ELSE false END),
e AS (SELECT batch_id, ds, page, unnest(from_json(body, '["JSON"]')) AS el FROM ok)
SELECT batch_id, ds, page,
       TRY_CAST(json_extract_string(el, '$.id') AS BIGINT) AS id,
       json_extract_string(el, '$.title') AS title,
       TRY_CAST(json_extract_string(el, '$.price') AS DOUBLE) AS price,
       json_extract_string(el, '$.description') AS description,
       json_extract_string(el, '$.category') AS category,
       json_extract_string(el, '$.image') AS image,
       CASE WHEN json_type(el, '$.rating') = 'OBJECT' THEN
            struct_pack(rate := TRY_CAST(json_extract_string(el, '$.rating.rate') AS DOUBLE),
                        count := TRY_CAST(json_extract_string(el, '$.rating.count') AS BIGINT)) END AS rating
FROM e
