-- uses _records
SELECT source_set, max(source_count) AS source_count, count(*) AS entity_count, sum(records) AS record_count
FROM (
    SELECT master_supplier_id, array_to_string(list_sort(list_distinct(list(source_system))), '+') AS source_set,
           CAST(count(DISTINCT source_system) AS INTEGER) AS source_count, count(*) AS records
    FROM keyed GROUP BY master_supplier_id
) GROUP BY source_set
