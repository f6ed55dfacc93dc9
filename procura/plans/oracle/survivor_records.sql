-- uses _records
SELECT master_supplier_id, supplier_name, supplier_name_normalized, email_clean, phone_digits, address_clean,
       city_clean, state_clean, country_clean, category_standardized, naics_code_clean, tax_id_clean,
       small_business_flag, risk_signal, source_system, batch_id
FROM master
