-- uses _records
, current_orders AS (
    SELECT DISTINCT ON (po_id) * FROM keyed WHERE source_system = 'purchase_orders' ORDER BY po_id, ingestion_timestamp DESC
)
SELECT *, savings / nullif(list_value, 0) AS savings_rate FROM (
    SELECT category_standardized, year(order_date_typed) || '-Q' || quarter(order_date_typed) AS order_quarter, count(*) AS order_count,
        count(*) FILTER (negotiated_price_amount < unit_price_amount) AS negotiated_orders,
        sum(quantity_ordered * unit_price_amount) AS list_value,
        sum(quantity_ordered * (unit_price_amount - coalesce(negotiated_price_amount, unit_price_amount))) AS savings
    FROM current_orders WHERE order_date_typed IS NOT NULL AND quantity_ordered IS NOT NULL AND unit_price_amount IS NOT NULL
    GROUP BY 1, 2
)
