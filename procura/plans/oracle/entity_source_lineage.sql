-- uses _records
SELECT k.master_supplier_id, k.source_system, count(*) AS record_count, count(DISTINCT k.raw_file_name) AS files,
       min(k.ingestion_timestamp) AS first_landed_at, max(k.ingestion_timestamp) AS last_landed_at,
       bool_or(k.source_system = m.source_system) AS is_survivor_source
FROM keyed k JOIN master m USING (master_supplier_id)
GROUP BY k.master_supplier_id, k.source_system
