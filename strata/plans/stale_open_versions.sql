-- Open versions with a later version of the same product, and that version's start.
SELECT product_id, scd_id, valid_from, repaired_valid_to
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS repaired_valid_to
    FROM (SELECT DISTINCT * FROM product_history) h
) v
WHERE valid_to IS NULL AND repaired_valid_to IS NOT NULL
