-- uses _records
-- uses _quality
SELECT count(*) AS total_checks, count(*) FILTER (WHERE quality_status = 'fail') AS failed_checks,
       avg(failure_percentage) AS avg_failure_percentage
FROM quality_metrics
