-- uses _records
SELECT supplier_name_clean, category_standardized, order_date_typed AS order_date,
       delivery_date_typed AS delivery_date, order_status_clean, quantity_ordered, negotiated_price_amount,
       annual_spend_amount, defective_units_count, compliance_status_clean, risk_signal_derived AS risk_signal,
       completeness_score
FROM keyed WHERE source_system = 'purchase_orders'
ORDER BY order_date_typed ASC NULLS FIRST, record_hash ASC
LIMIT 20
