SELECT product_id, price FROM catalog_current WHERE product_id = 7
