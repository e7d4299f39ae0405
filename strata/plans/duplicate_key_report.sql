WITH g AS (SELECT *, count(*) AS n FROM raw_products WHERE id IS NOT NULL GROUP BY ALL)
SELECT dt, id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, count(DISTINCT price) AS distinct_prices,
       count(*) > 1 AS conflicting
FROM g GROUP BY dt, id HAVING sum(n) >= 2
