-- uses _records
-- uses _quality
SELECT dq_run_id, table_name, rule_name, records_checked, records_failed, failure_percentage, run_timestamp,
       severity, quality_status
FROM quality_metrics
