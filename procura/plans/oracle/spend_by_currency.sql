-- uses _records
SELECT master_supplier_id, currency, count(*) AS records,
       CAST(coalesce(sum(CAST(annual_spend_amount AS DECIMAL(38, 10))), 0) AS DOUBLE) AS spend
FROM keyed GROUP BY master_supplier_id, currency
