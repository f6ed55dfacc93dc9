quality_wide AS (
    SELECT 'silver_supplier_standardized' AS table_name, record_hash, source_system,
           supplier_name, email_clean, phone_digits, state_clean, tax_id_clean, city_clean, country_clean,
           category_standardized, naics_code_clean, supplier_name_clean,
           CAST(completeness_score AS VARCHAR) AS completeness_score,
           CAST(NULL AS VARCHAR) AS duplicate_score
    FROM dedup
    UNION ALL
    SELECT 'silver_supplier_deduplicated', record_hash, source_system,
           supplier_name, email_clean, phone_digits, state_clean, tax_id_clean, city_clean, country_clean,
           category_standardized, naics_code_clean, supplier_name_clean,
           CAST(completeness_score AS VARCHAR), CAST(duplicate_score AS VARCHAR)
    FROM dedup
),
checked_values AS (
    SELECT * FROM quality_wide
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, record_hash, source_system))))
),
rule_failures AS (
    SELECT r.rule_name, r.table_name, r.severity, r.column_name, v.record_hash, v.source_system, v.value,
        CASE
            WHEN r.rule_type = 'not_null' THEN v.value IS NULL OR trim(v.value) = ''
            WHEN r.allow_null AND (v.value IS NULL OR trim(v.value) = '') THEN false
            WHEN v.value IS NULL THEN true
            WHEN r.rule_type = 'email' THEN NOT regexp_full_match(v.value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
            WHEN r.rule_type = 'phone' THEN length(v.value) <> 10
            WHEN r.rule_type = 'regex' THEN NOT regexp_matches(v.value, r.pattern)
            WHEN r.rule_type = 'valid_values' THEN NOT list_contains(r.valid_values, v.value)
            WHEN r.rule_type = 'min_value' THEN coalesce(TRY_CAST(v.value AS DOUBLE) < r.min_value, false)
            WHEN r.rule_type = 'max_value' THEN coalesce(TRY_CAST(v.value AS DOUBLE) > r.max_value, false)
        END AS failed
    FROM quality_rules r
    JOIN checked_values v ON v.table_name = r.table_name AND v.column_name = r.column_name
),
quality AS (
    SELECT 'dq-batch-0001' AS dq_run_id, table_name, rule_name, count(*) AS records_checked,
           count(*) FILTER (WHERE failed) AS records_failed,
           CASE WHEN count(*) = 0 THEN 0.0
                ELSE floor((20000 * count(*) FILTER (WHERE failed) + count(*)) / (2 * count(*))) / 10000.0
           END AS failure_percentage,
           TIMESTAMP '2026-01-01 00:00:00' AS run_timestamp, min(severity) AS severity
    FROM rule_failures GROUP BY table_name, rule_name
),
quality_metrics AS (
    SELECT *, CASE WHEN failure_percentage = 0 THEN 'pass' WHEN failure_percentage <= 0.05 THEN 'watch'
                   ELSE 'fail' END AS quality_status
    FROM quality
)
