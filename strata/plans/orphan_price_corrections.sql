SELECT fix_id, product_id, requested_at, price
FROM price_corrections p
WHERE p.product_id NOT IN (SELECT product_id FROM catalog_current WHERE product_id IS NOT NULL)
  AND p.product_id NOT IN (SELECT id FROM raw_products WHERE id IS NOT NULL)
