-- uses _records
SELECT strftime(ingestion_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS arrival_month, count(*) AS lines,
       count(order_date_typed) AS dated_lines,
       count(*) FILTER (WHERE date_diff('day', order_date_typed,
                                        CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE)) > 30) AS late_lines,
       CAST(max(date_diff('day', order_date_typed, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE))) AS INTEGER)
           AS max_lateness_days,
       CAST(quantile_disc(date_diff('day', order_date_typed, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE)),
                          0.5) AS INTEGER) AS median_lateness_days
FROM keyed WHERE source_system = 'purchase_orders'
GROUP BY 1
