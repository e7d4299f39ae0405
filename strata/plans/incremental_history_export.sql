SELECT product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at, scd_id, updated_at, valid_from, valid_to,
       CASE WHEN valid_from > TIMESTAMPTZ '2026-02-01 00:00:00+00'
             AND valid_from <= TIMESTAMPTZ '2026-02-15 00:00:00+00' THEN 'open' ELSE 'close' END AS op
FROM (SELECT DISTINCT * FROM product_history) h
WHERE (valid_from > TIMESTAMPTZ '2026-02-01 00:00:00+00' AND valid_from <= TIMESTAMPTZ '2026-02-15 00:00:00+00')
   OR (valid_to > TIMESTAMPTZ '2026-02-01 00:00:00+00' AND valid_to <= TIMESTAMPTZ '2026-02-15 00:00:00+00')
