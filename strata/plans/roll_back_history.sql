SELECT DISTINCT product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at, scd_id, updated_at, valid_from,
       CASE WHEN valid_to <= TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN valid_to END AS valid_to
FROM product_history WHERE valid_from <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
