SELECT * FROM catalog_current
