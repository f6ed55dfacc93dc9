-- uses _records
, current_orders AS (
    SELECT DISTINCT ON (po_id) * FROM keyed WHERE source_system = 'purchase_orders' ORDER BY po_id, ingestion_timestamp DESC
),
registered AS (
    SELECT DISTINCT ON (supplier_name_match_key) supplier_name_match_key, lower(trim(small_business_flag)) IN ('y', 'yes') AS small
    FROM keyed WHERE source_system = 'gov_registry' AND supplier_name_match_key IS NOT NULL AND lower(trim(small_business_flag)) IN ('y', 'yes', 'n', 'no')
    ORDER BY supplier_name_match_key, ingestion_timestamp DESC, small DESC
)
SELECT *, small_business_spend / nullif(total_spend, 0) AS small_business_share FROM (
    SELECT year(order_date_typed) AS order_year, category_standardized, count(*) AS order_count, coalesce(sum(annual_spend_amount), 0) AS total_spend,
        coalesce(sum(annual_spend_amount) FILTER (small), 0) AS small_business_spend,
        coalesce(sum(annual_spend_amount) FILTER (small IS NULL), 0) AS unclassified_spend
    FROM current_orders LEFT JOIN registered USING (supplier_name_match_key) GROUP BY 1, 2
)
