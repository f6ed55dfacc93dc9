-- uses _records
SELECT master_supplier_id, record_hash, supplier_name_normalized, master_supplier_name_normalized, name_similarity,
       duplicate_score
FROM dedup
