-- uses _records
SELECT master_supplier_id, supplier_name, category_standardized, state_clean, source_system, source_record_count,
       source_system_count, duplicate_record_count, avg_completeness_score, activity_count, last_activity_date
FROM master
