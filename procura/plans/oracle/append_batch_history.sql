-- uses _records
SELECT strftime(ingestion_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS batch_id, source_system, count(*) AS record_count
FROM canonical GROUP BY 1, 2
