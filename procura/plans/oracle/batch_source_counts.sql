-- uses _records
SELECT 'batch-0001' AS batch_id, source_system, count(*) AS record_count FROM keyed GROUP BY source_system
