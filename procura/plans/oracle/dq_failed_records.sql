-- uses _records
-- uses _quality
SELECT rule_name, table_name, severity, column_name, record_hash, source_system, value AS failed_value
FROM rule_failures WHERE failed
