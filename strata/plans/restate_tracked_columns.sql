-- A version starts a row if the version before it differs in title, price or category; the
-- row ends where the last version before the next such start ends.
WITH v AS (
    SELECT *, row_number() OVER w AS k,
           row_number() OVER w = 1 OR (title, price, category) IS DISTINCT FROM (lag(title) OVER w, lag(price) OVER w, lag(category) OVER w) AS starts
    FROM (SELECT DISTINCT * FROM product_history)
    WINDOW w AS (PARTITION BY product_id ORDER BY valid_from, scd_id)
)
SELECT product_id, title, price, category, description, rating_rate, rating_count, stg_updated_at, scd_id, updated_at, valid_from,
       (SELECT arg_max(struct_pack(t := o.valid_to), o.k).t FROM v o WHERE o.product_id = s.product_id AND o.k >= s.k
           AND NOT EXISTS (SELECT 1 FROM v n WHERE n.product_id = s.product_id AND n.starts AND n.k > s.k AND n.k <= o.k)) AS valid_to
FROM v s WHERE starts
