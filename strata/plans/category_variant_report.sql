-- Category spellings equal after trimming, collapsing white space and lower-casing.
WITH s AS (SELECT category, count(*) AS n FROM raw_products WHERE category IS NOT NULL GROUP BY category)
SELECT lower(trim(regexp_replace(category, '\s+', ' ', 'g'))) AS normalized,
       list_sort(list(category)) AS variants, sum(n)::BIGINT AS rows
FROM s
GROUP BY 1
HAVING count(*) >= 2
