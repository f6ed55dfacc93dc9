-- uses _records
SELECT source_system, category, naics_code, tax_id, category_standardized, naics_code_clean, tax_id_clean,
       tax_id_is_valid
FROM keyed
