WITH d AS (SELECT DISTINCT * FROM product_history),
f AS (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS next_from FROM d)
SELECT 'repeated_rows' AS check_name, ((SELECT count(*) FROM product_history) - (SELECT count(*) FROM d))::BIGINT AS violations
UNION ALL SELECT 'duplicate_scd_id', (SELECT count(*) FROM (SELECT scd_id FROM d GROUP BY scd_id HAVING count(*) > 1))
UNION ALL SELECT 'open_versions', (SELECT count(*) FROM (SELECT product_id FROM d GROUP BY product_id
                                                         HAVING count(*) FILTER (WHERE valid_to IS NULL) <> 1))
UNION ALL SELECT 'bad_interval', (SELECT count(*) FROM d WHERE valid_to <= valid_from)
UNION ALL SELECT 'gap_or_overlap', (SELECT count(*) FROM f WHERE valid_to IS NOT NULL AND next_from IS NOT NULL
                                                             AND valid_to <> next_from)
UNION ALL SELECT 'updated_at_mismatch', (SELECT count(*) FROM d WHERE updated_at IS DISTINCT FROM valid_from)
UNION ALL SELECT 'scd_id_mismatch', (SELECT count(*) FROM d WHERE scd_id IS DISTINCT FROM
                                     md5(CAST(product_id AS VARCHAR) || '|' || strftime(timezone('UTC', valid_from), '%Y-%m-%d %H:%M:%S')))
