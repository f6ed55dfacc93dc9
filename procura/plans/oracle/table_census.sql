-- uses _records
-- uses _quality
SELECT 'bronze' AS layer, 'bronze_' || c.source_system AS table_name, count(*) AS rows,
       max(n.columns) + 5 AS columns
FROM canonical c JOIN (
    SELECT table_name AS source_system, count(*) AS columns FROM duckdb_columns() GROUP BY table_name
) n USING (source_system)
GROUP BY c.source_system
UNION ALL SELECT 'silver', 'silver_supplier_standardized', count(*), 55 FROM keyed
UNION ALL SELECT 'silver', 'silver_supplier_deduplicated', count(*), 61 FROM keyed
UNION ALL SELECT 'gold', 'gold_supplier_master', count(*), 22 FROM master
UNION ALL SELECT 'gold', 'gold_supplier_quality_metrics', count(*), 9 FROM quality_metrics
UNION ALL SELECT 'gold', 'gold_supplier_spend_summary', count(*), 4 FROM spend
UNION ALL SELECT 'gold', 'gold_supplier_category_analytics', count(*), 6 FROM category_cells
UNION ALL SELECT 'gold', 'gold_ml_supplier_features', count(*), 9 FROM features
