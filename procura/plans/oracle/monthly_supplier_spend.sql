-- uses _records
SELECT m.master_supplier_id, m.order_month, m.order_lines, CAST(m.spend AS DOUBLE) AS spend,
       CAST(coalesce(p.spend, 0) AS DOUBLE) AS prev_month_spend,
       CAST(m.spend - coalesce(p.spend, 0) AS DOUBLE) AS spend_change
FROM (
    SELECT master_supplier_id, strftime(order_date_typed, '%Y-%m') AS order_month, count(*) AS order_lines,
           coalesce(sum(CAST(annual_spend_amount AS DECIMAL(38, 10))), 0) AS spend,
           strftime(date_trunc('month', order_date_typed) - INTERVAL 1 MONTH, '%Y-%m') AS prev_month
    FROM keyed WHERE source_system = 'purchase_orders' AND order_date_typed IS NOT NULL
    GROUP BY 1, 2, 5
) m
LEFT JOIN (
    SELECT master_supplier_id, strftime(order_date_typed, '%Y-%m') AS order_month,
           coalesce(sum(CAST(annual_spend_amount AS DECIMAL(38, 10))), 0) AS spend
    FROM keyed WHERE source_system = 'purchase_orders' AND order_date_typed IS NOT NULL
    GROUP BY 1, 2
) p ON p.master_supplier_id = m.master_supplier_id AND p.order_month = m.prev_month
