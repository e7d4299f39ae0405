SELECT category, count(DISTINCT product_id) AS products, count(*) AS versions,
       count(valid_to) AS closed_versions
FROM (SELECT DISTINCT * FROM product_history) h
GROUP BY category
