-- uses _records
, current_orders AS (
    SELECT DISTINCT ON (po_id) * FROM keyed WHERE source_system = 'purchase_orders' ORDER BY po_id, ingestion_timestamp DESC
),
vendors AS (
    SELECT k.supplier_name_match_key, count(*) AS vendor_records, CAST(sum(CAST(annual_spend_amount AS DECIMAL(38, 10))) AS DOUBLE) AS stated_spend
    FROM (SELECT DISTINCT * FROM keyed WHERE source_system = 'erp_export') k WHERE supplier_name_match_key IS NOT NULL GROUP BY 1
),
years AS (
    SELECT supplier_name_match_key, year(order_date_typed) AS order_year, count(*) AS order_count,
        CAST(coalesce(sum(CAST(annual_spend_amount AS DECIMAL(38, 10))), 0) AS DOUBLE) AS order_spend
    FROM current_orders WHERE supplier_name_match_key IS NOT NULL GROUP BY 1, 2
)
SELECT supplier_name_match_key, order_year, coalesce(vendor_records, 0) AS vendor_records, stated_spend, coalesce(order_count, 0) AS order_count,
    coalesce(order_spend, 0) AS order_spend, coalesce(order_spend, 0) - stated_spend AS spend_gap
FROM vendors FULL JOIN years USING (supplier_name_match_key)
