WITH b AS (SELECT *, (CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN
                  CASE WHEN json_type(body) = 'ARRAY'
                       THEN len(list_filter(json_type(body, '$[*]'), lambda t: t <> 'OBJECT')) = 0
                       ELSE false END
              ELSE false END) AS parses FROM feed_batches)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start, count(*) AS fetches,
       count(*) FILTER (WHERE status <> 200) AS failed,
       count(*) FILTER (WHERE status = 200 AND NOT parses) AS unparseable
FROM b GROUP BY 1
