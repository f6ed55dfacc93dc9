-- uses _records
SELECT master_supplier_id, record_hash, source_system, completeness_score, record_rank, is_master_record FROM dedup
