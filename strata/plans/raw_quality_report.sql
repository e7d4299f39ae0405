WITH g AS (SELECT *, count(*) AS n FROM raw_products GROUP BY ALL)
SELECT dt, sum(n)::BIGINT AS rows,
       sum(CASE WHEN id IS NULL THEN n ELSE 0 END)::BIGINT AS null_id,
       sum(CASE WHEN id IS NOT NULL AND id NOT BETWEEN -2147483648 AND 2147483647 THEN n ELSE 0 END)::BIGINT AS out_of_range_id,
       sum(CASE WHEN price IS NULL THEN n ELSE 0 END)::BIGINT AS null_price,
       sum(CASE WHEN price < 0 THEN n ELSE 0 END)::BIGINT AS negative_price,
       sum(CASE WHEN rating.rate IS NULL THEN n ELSE 0 END)::BIGINT AS null_rating_rate,
       sum(CASE WHEN rating.count IS NULL THEN n ELSE 0 END)::BIGINT AS null_rating_count,
       sum(n - 1)::BIGINT AS repeated_rows,
       count(DISTINCT id) AS distinct_ids
FROM g GROUP BY dt
