-- uses _records
SELECT min(dedupe_key) AS dedupe_key, master_supplier_id,
       count(DISTINCT supplier_name_match_key) AS distinct_names, count(*) AS record_count,
       count(DISTINCT source_system) AS source_count
FROM keyed
WHERE starts_with(dedupe_key, 'phone:') OR starts_with(dedupe_key, 'email:')
GROUP BY master_supplier_id
HAVING count(DISTINCT supplier_name_match_key) >= 3
