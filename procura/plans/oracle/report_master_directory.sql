-- uses _records
SELECT supplier_name, category_standardized, state_clean, source_record_count, source_system_count,
       duplicate_record_count, avg_completeness_score, activity_count, risk_signal
FROM master ORDER BY supplier_name ASC NULLS FIRST
