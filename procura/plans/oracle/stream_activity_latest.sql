-- uses _records
SELECT supplier_name_match_key, ingestion_timestamp AS landed_at, activity_count_typed AS activity_count,
       last_activity_date_typed AS last_activity_date, risk_signal_derived AS risk_signal, extracts_seen
FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_name_match_key
                                 ORDER BY ingestion_timestamp DESC, record_hash ASC) AS rn,
           count(*) OVER (PARTITION BY supplier_name_match_key) AS extracts_seen
    FROM keyed WHERE source_system = 'activity_extract' AND supplier_name_match_key IS NOT NULL
) WHERE rn = 1
