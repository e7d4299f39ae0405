SELECT dt, landed_at, (CAST(timezone('UTC', landed_at) AS DATE) - CAST(dt AS DATE))::INTEGER AS days_late
FROM (SELECT dt, max(CAST(ingested_at AS TIMESTAMPTZ)) AS landed_at FROM raw_products GROUP BY dt) d
WHERE CAST(timezone('UTC', landed_at) AS DATE) > CAST(dt AS DATE)
