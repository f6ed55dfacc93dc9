-- uses _records
, landed AS (
    SELECT master_supplier_id, completeness_score, strftime(ingestion_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month FROM keyed
),
batches AS (
    SELECT month, count(*) AS source_records FROM landed GROUP BY month
),
entities AS (
    SELECT b.month, l.master_supplier_id, avg(l.completeness_score) AS mean, count(*) AS n, min(l.month) = b.month AS is_new
    FROM batches b JOIN landed l ON l.month <= b.month GROUP BY b.month, l.master_supplier_id
)
SELECT b.month AS batch_id, any_value(b.source_records) AS source_records, count(*) FILTER (e.is_new) AS new_suppliers, count(*) AS mastered_suppliers,
    avg(e.mean) AS avg_completeness_score, max(e.n) AS max_duplicate_record_count
FROM batches b JOIN entities e ON e.month = b.month GROUP BY b.month
