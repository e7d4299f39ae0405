-- A period of equal price is a promotion if the prices before and after it are higher.
WITH v AS (
    SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w AS starts
    FROM (SELECT DISTINCT * FROM product_history)
    WINDOW w AS (PARTITION BY product_id ORDER BY valid_from, scd_id)
),
p AS (
    SELECT product_id, valid_from AS t, price, coalesce(rating_count, 0) AS n,
           row_number() OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS k
    FROM v WHERE starts
)
SELECT p.product_id, p.t AS started_at, a.t AS ended_at, b.price AS usual_price, p.price AS promo_price,
       (a.n - p.n) / ((epoch_us(a.t) - epoch_us(p.t)) / 86400000000.0) AS ratings_per_day,
       (p.n - b.n) / ((epoch_us(p.t) - epoch_us(b.t)) / 86400000000.0) AS ratings_per_day_before
FROM p JOIN p b ON b.product_id = p.product_id AND b.k = p.k - 1 JOIN p a ON a.product_id = p.product_id AND a.k = p.k + 1
WHERE p.price < b.price AND p.price < a.price
