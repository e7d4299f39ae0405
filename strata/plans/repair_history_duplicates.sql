SELECT DISTINCT * FROM product_history
