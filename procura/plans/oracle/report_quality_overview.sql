-- uses _records
-- uses _quality
SELECT rule_name, severity, records_checked, records_failed, failure_percentage, quality_status, run_timestamp
FROM quality_metrics ORDER BY failure_percentage DESC, severity ASC
