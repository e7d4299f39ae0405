SELECT strftime(d.d, '%Y-%m-%d') AS dt
FROM generate_series(DATE '2026-02-15', DATE '2026-03-31', INTERVAL 1 DAY) AS d(d)
WHERE strftime(d.d, '%Y-%m-%d') NOT IN (SELECT DISTINCT dt FROM raw_products WHERE dt IS NOT NULL)
