-- uses _records
SELECT source_system, supplier_name, supplier_name_clean, supplier_name_normalized, supplier_name_match_key FROM keyed
