-- uses _records
SELECT order_date_typed AS order_date, count(*) AS order_lines,
       CAST(coalesce(sum(CAST(annual_spend_amount AS DECIMAL(38, 10))), 0) AS DOUBLE) AS total_spend,
       count(*) FILTER (WHERE date_diff('day', order_date_typed,
                                        CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE)) > 30) AS late_lines
FROM keyed WHERE source_system = 'purchase_orders' AND order_date_typed IS NOT NULL
GROUP BY 1
