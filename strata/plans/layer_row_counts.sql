SELECT 'feed_batches' AS table_name, count(*) AS row_count FROM feed_batches
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'catalog_current', count(*) FROM catalog_current
UNION ALL SELECT 'product_history', count(*) FROM product_history
UNION ALL SELECT 'price_corrections', count(*) FROM price_corrections
UNION ALL SELECT 'raw_products/dt=' || dt, count(*) FROM raw_products GROUP BY dt
