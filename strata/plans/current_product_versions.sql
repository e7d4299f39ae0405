SELECT product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at, scd_id, updated_at, valid_from, valid_to FROM product_history WHERE valid_to IS NULL
