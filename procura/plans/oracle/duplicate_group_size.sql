-- uses _records
SELECT master_supplier_id, min(dedupe_key) AS dedupe_key, count(*) AS duplicate_record_count
FROM keyed GROUP BY master_supplier_id
