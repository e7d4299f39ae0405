WITH f AS (
    SELECT dt,
       bool_or(id IS NOT NULL) AS has_id,
       bool_or(title IS NOT NULL) AS has_title,
       bool_or(price IS NOT NULL) AS has_price,
       bool_or(description IS NOT NULL) AS has_description,
       bool_or(category IS NOT NULL) AS has_category,
       bool_or(image IS NOT NULL) AS has_image,
       bool_or(rating IS NOT NULL) AS has_rating,
       bool_or(ingested_at IS NOT NULL) AS has_ingested_at
    FROM raw_products GROUP BY dt
), p AS (SELECT dt, list_filter([CASE WHEN has_id THEN 'id' END, CASE WHEN has_title THEN 'title' END, CASE WHEN has_price THEN 'price' END, CASE WHEN has_description THEN 'description' END, CASE WHEN has_category THEN 'category' END, CASE WHEN has_image THEN 'image' END, CASE WHEN has_rating THEN 'rating' END, CASE WHEN has_ingested_at THEN 'ingested_at' END], lambda x: x IS NOT NULL) AS present_columns FROM f)
SELECT dt, present_columns,
       coalesce(present_columns <> lag(present_columns) OVER (ORDER BY dt), false) AS changed
FROM p
