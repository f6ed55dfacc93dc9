-- uses _records
SELECT m.master_supplier_id, m.supplier_name, m.category_standardized, m.state_clean, m.source_record_count,
       m.source_system_count, m.duplicate_record_count, m.avg_completeness_score,
       coalesce(s.total_annual_spend, 0.0) AS total_annual_spend, f.has_valid_email, f.has_valid_phone,
       f.has_high_risk_signal
FROM master m LEFT JOIN spend s USING (master_supplier_id) LEFT JOIN features f USING (master_supplier_id)
