-- uses _records
SELECT state_clean, category_standardized, supplier_count, total_annual_spend, avg_completeness_score
FROM category_cells ORDER BY supplier_count DESC, total_annual_spend DESC
