-- uses _records
-- uses _quality
SELECT rule_name, records_checked, records_failed, failure_percentage, quality_status
FROM quality_metrics ORDER BY rule_name
