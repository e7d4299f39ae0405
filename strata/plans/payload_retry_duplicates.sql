SELECT batch_id, ds, page, first_batch_id FROM (
    SELECT batch_id, ds, page,
           first_value(batch_id) OVER (PARTITION BY ds, page, body ORDER BY fetched_at, batch_id) AS first_batch_id,
           row_number() OVER (PARTITION BY ds, page, body ORDER BY fetched_at, batch_id) AS n
    FROM feed_batches WHERE status = 200
) x WHERE n > 1
