-- A body parses when it is a JSON array whose elements are all objects.
WITH b AS (SELECT *, (CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN
                  CASE WHEN json_type(body) = 'ARRAY'
                       THEN len(list_filter(json_type(body, '$[*]'), lambda t: t <> 'OBJECT')) = 0
                       ELSE false END
              ELSE false END) AS parses FROM feed_batches),
p AS (
    SELECT ds, page, count(*) AS fetches,
           count(*) FILTER (WHERE status <> 200) AS failed,
           count(*) FILTER (WHERE status = 200 AND NOT parses) AS unparseable,
           count(*) FILTER (WHERE parses) AS good
    FROM b GROUP BY ds, page
)
SELECT ds, count(*) AS pages, sum(fetches)::BIGINT AS fetches, sum(failed)::BIGINT AS failed,
       sum(unparseable)::BIGINT AS unparseable, count(*) FILTER (WHERE fetches > 1) AS retried_pages,
       count(*) FILTER (WHERE good = 0) AS lost_pages
FROM p GROUP BY ds
