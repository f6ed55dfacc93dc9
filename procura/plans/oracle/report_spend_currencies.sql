-- uses _records
SELECT m.supplier_name, s.total_annual_spend, s.primary_currency, s.currency_count
FROM master m LEFT JOIN spend s USING (master_supplier_id)
ORDER BY s.total_annual_spend DESC NULLS LAST
