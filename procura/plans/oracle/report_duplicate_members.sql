-- uses _records
SELECT supplier_name_clean, source_system, dedupe_key, duplicate_record_count, duplicate_score, record_rank,
       is_master_record, annual_spend_amount, risk_signal_derived AS risk_signal
FROM dedup WHERE duplicate_record_count > 1
ORDER BY dedupe_key ASC, record_rank ASC
LIMIT 40
