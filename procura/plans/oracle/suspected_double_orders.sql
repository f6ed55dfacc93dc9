-- uses _records
, current_orders AS (
    SELECT DISTINCT ON (po_id) * FROM keyed WHERE source_system = 'purchase_orders' ORDER BY po_id, ingestion_timestamp DESC
),
valued AS (
    SELECT po_id, supplier_name_match_key, order_date_typed AS order_date,
        CAST(quantity_ordered AS DECIMAL(18, 6)) * CAST(coalesce(negotiated_price_amount, unit_price_amount) AS DECIMAL(18, 6)) AS value
    FROM current_orders WHERE order_status_clean IS DISTINCT FROM 'Cancelled' AND supplier_name_match_key IS NOT NULL AND order_date_typed IS NOT NULL
),
starts AS (
    SELECT *, coalesce(order_date - lag(order_date) OVER w > 30, true) AS is_start FROM valued WHERE value > 0
    WINDOW w AS (PARTITION BY supplier_name_match_key, value ORDER BY order_date, po_id)
),
sets AS (
    SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY supplier_name_match_key, value ORDER BY order_date, po_id) AS number FROM starts
)
SELECT first(po_id ORDER BY order_date, po_id) AS first_po_id, supplier_name_match_key, CAST(value AS DOUBLE) AS order_value, count(*) AS order_count,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date, CAST(value AS DOUBLE) * (count(*) - 1) AS excess_value
FROM sets GROUP BY supplier_name_match_key, value, number HAVING count(*) > 1
