-- Links are the geometric means of day-to-day price ratios; the index multiplies them up from 100.
WITH prices AS (
SELECT h.product_id, d.d::DATE AS day, h.price, h.category, h.scd_id
FROM (SELECT DISTINCT * FROM product_history) h
JOIN generate_series(DATE '2026-01-01', DATE '2026-02-14', INTERVAL 1 DAY) AS d(d)
  ON timezone('UTC', h.valid_from) <= d.d + INTERVAL '23:59:59'
 AND (h.valid_to IS NULL OR timezone('UTC', h.valid_to) > d.d + INTERVAL '23:59:59')
QUALIFY row_number() OVER (PARTITION BY product_id, d.d ORDER BY valid_from DESC, scd_id DESC) = 1
),
days AS (
    SELECT p.category, p.day, avg(p.price) AS avg_price, count(b.price) AS matched_products, coalesce(avg(ln(p.price / b.price)), 0) AS link
    FROM prices p LEFT JOIN prices b ON b.product_id = p.product_id AND b.day = p.day - 1
         AND b.category IS NOT DISTINCT FROM p.category AND b.price > 0 AND p.price > 0
    GROUP BY p.category, p.day
)
SELECT d.category, d.day, 100 * exp((SELECT sum(link) FROM days e WHERE e.category IS NOT DISTINCT FROM d.category AND e.day <= d.day)) AS price_index,
       matched_products, avg_price
FROM days d
