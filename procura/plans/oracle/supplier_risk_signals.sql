-- uses _records
SELECT master_supplier_id, count(*) AS order_count,
       CAST(coalesce(sum(CAST(defective_units_count AS DECIMAL(38, 10))), 0) AS DOUBLE) AS defective_units,
       count(*) FILTER (WHERE compliance_status_clean = 'No') AS non_compliant_orders,
       count(*) FILTER (WHERE order_status_clean IS NULL OR order_status_clean <> 'Delivered') AS undelivered_orders,
       avg(delivery_days) AS avg_delivery_days,
       count(*) FILTER (WHERE risk_signal_derived = 'high') AS high_risk_orders
FROM keyed WHERE record_type = 'procurement_transaction'
GROUP BY master_supplier_id
