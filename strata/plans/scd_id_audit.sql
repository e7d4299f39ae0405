SELECT scd_id, product_id, valid_from,
       md5(coalesce(CAST(product_id AS VARCHAR), '') || '|' ||
           coalesce(strftime(timezone('UTC', valid_from), '%Y-%m-%d %H:%M:%S'), '')) AS expected_scd_id,
       scd_id IS NOT DISTINCT FROM md5(coalesce(CAST(product_id AS VARCHAR), '') || '|' ||
           coalesce(strftime(timezone('UTC', valid_from), '%Y-%m-%d %H:%M:%S'), '')) AS matches
FROM (SELECT DISTINCT * FROM product_history) h
