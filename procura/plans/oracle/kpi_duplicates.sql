-- uses _records
SELECT count(*) FILTER (WHERE duplicate_record_count > 1) AS duplicate_groups,
       coalesce(sum(duplicate_record_count) FILTER (WHERE duplicate_record_count > 1), 0) AS duplicate_records,
       max(duplicate_record_count) AS largest_group
FROM master
