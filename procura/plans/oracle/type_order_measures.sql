-- uses _records
SELECT source_system, po_id, quantity_ordered, unit_price_amount, negotiated_price_amount, defective_units_count,
       annual_spend_amount, activity_count_typed AS activity_count, order_date_typed AS order_date,
       delivery_date_typed AS delivery_date, last_activity_date_typed AS last_activity_date, delivery_days,
       order_status_clean, compliance_status_clean
FROM keyed
