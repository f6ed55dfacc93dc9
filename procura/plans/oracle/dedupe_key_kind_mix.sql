-- uses _records
SELECT key_kind, source_system, sum(records) AS records, count(*) AS entities,
       count(*) FILTER (WHERE n > 1) AS multi_record_entities
FROM (
    SELECT CASE WHEN position(':' IN k.dedupe_key) > 0 THEN split_part(k.dedupe_key, ':', 1) ELSE 'hash' END
               AS key_kind,
           k.source_system, k.master_supplier_id, count(*) AS records, max(s.duplicate_record_count) AS n
    FROM keyed k JOIN summary s USING (master_supplier_id)
    GROUP BY 1, 2, 3
) GROUP BY key_kind, source_system
