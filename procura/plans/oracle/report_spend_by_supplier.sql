-- uses _records
SELECT m.supplier_name, m.category_standardized, m.state_clean, s.total_annual_spend, s.primary_currency
FROM master m JOIN spend s USING (master_supplier_id)
ORDER BY s.total_annual_spend DESC
