-- uses _records
SELECT 'state' AS dimension, state_clean AS value, count(DISTINCT master_supplier_id) AS supplier_count
FROM keyed GROUP BY state_clean
UNION ALL
SELECT 'category', category_standardized, count(DISTINCT master_supplier_id)
FROM keyed GROUP BY category_standardized
