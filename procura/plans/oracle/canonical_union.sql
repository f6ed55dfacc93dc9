-- uses _records
SELECT source_system, source_priority, ingestion_timestamp, raw_file_name, supplier_name, email, phone, address,
       city, state, country, category, naics_code, tax_id, annual_spend, currency, event_name, small_business_flag,
       activity_count, last_activity_date, risk_signal, po_id, order_date, delivery_date, order_status, quantity,
       unit_price, negotiated_price, defective_units, compliance_status
FROM canonical
