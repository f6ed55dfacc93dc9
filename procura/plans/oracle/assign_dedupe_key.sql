-- uses _records
SELECT source_system, record_hash, dedupe_key, master_supplier_id FROM keyed
