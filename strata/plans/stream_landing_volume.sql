SELECT timezone('UTC', date_trunc('hour', timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)))) AS window_start, count(*) AS rows,
       count(DISTINCT dt) AS days,
       count(*) FILTER (WHERE CAST(dt AS DATE) < CAST(timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS DATE)) AS late_rows
FROM raw_products GROUP BY 1
