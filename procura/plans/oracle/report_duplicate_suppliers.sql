-- uses _records
SELECT supplier_name, category_standardized, state_clean, source_record_count, duplicate_record_count,
       source_system_count, avg_completeness_score
FROM master WHERE duplicate_record_count > 1
ORDER BY duplicate_record_count DESC, supplier_name ASC NULLS FIRST
