-- Raw rows in staging names and types; ids and counts outside int32 become NULL.
SELECT CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN id::INTEGER END AS product_id,
       title, price, category, description,
       rating.rate AS rating_rate,
       CASE WHEN rating.count BETWEEN -2147483648 AND 2147483647 THEN rating.count::INTEGER END AS rating_count,
       ingested_at, dt
FROM raw_products
