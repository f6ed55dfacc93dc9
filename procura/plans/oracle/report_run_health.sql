-- uses _records
SELECT batch_id, count(*) AS supplier_records, count(DISTINCT master_supplier_id) AS mastered_suppliers,
       avg(avg_completeness_score) AS avg_completeness_score,
       max(duplicate_record_count) AS max_duplicate_record_count
FROM master GROUP BY batch_id ORDER BY batch_id DESC
