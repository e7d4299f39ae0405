-- When staging repeats a product id, the row a snapshot would read stands for it.
SELECT s.product_id,
       CASE WHEN o.product_id IS NULL THEN 'new'
            WHEN len(list_filter([CASE WHEN s.title IS DISTINCT FROM o.title THEN 'title' END,
                    CASE WHEN s.price IS DISTINCT FROM o.price THEN 'price' END,
                    CASE WHEN s.category IS DISTINCT FROM o.category THEN 'category' END,
                    CASE WHEN s.rating_rate IS DISTINCT FROM o.rating_rate THEN 'rating_rate' END,
                    CASE WHEN s.rating_count IS DISTINCT FROM o.rating_count THEN 'rating_count' END],
                   lambda x: x IS NOT NULL)) = 0 THEN 'unchanged' ELSE 'changed' END AS change,
       CASE WHEN o.product_id IS NULL THEN []::VARCHAR[] ELSE list_filter([CASE WHEN s.title IS DISTINCT FROM o.title THEN 'title' END,
                    CASE WHEN s.price IS DISTINCT FROM o.price THEN 'price' END,
                    CASE WHEN s.category IS DISTINCT FROM o.category THEN 'category' END,
                    CASE WHEN s.rating_rate IS DISTINCT FROM o.rating_rate THEN 'rating_rate' END,
                    CASE WHEN s.rating_count IS DISTINCT FROM o.rating_count THEN 'rating_count' END],
                   lambda x: x IS NOT NULL) END AS changed_columns
FROM (SELECT * EXCLUDE (src_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY stg_updated_at DESC, price DESC NULLS LAST,
               title DESC NULLS LAST, description DESC NULLS LAST, category DESC NULLS LAST,
               rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST) AS src_rank
    FROM catalog_current WHERE product_id IS NOT NULL) ranked WHERE src_rank = 1) s
LEFT JOIN (SELECT product_id, title, price, category, rating_rate, rating_count FROM product_history WHERE valid_to IS NULL
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, scd_id DESC) = 1) o ON s.product_id = o.product_id
