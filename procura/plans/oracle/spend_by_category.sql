-- uses _records
SELECT category_standardized,
       CAST(coalesce(sum(CAST(annual_spend_amount AS DECIMAL(38, 10))), 0) AS DOUBLE) AS total_annual_spend,
       count(DISTINCT master_supplier_id) AS supplier_count
FROM keyed GROUP BY category_standardized
