-- uses _records
-- uses _quality
SELECT 'bronze_' || source_system AS table_name, count(*) AS row_count FROM canonical GROUP BY source_system
UNION ALL SELECT 'silver_supplier_standardized', count(*) FROM keyed
UNION ALL SELECT 'silver_supplier_deduplicated', count(*) FROM keyed
UNION ALL SELECT 'gold_supplier_master', count(*) FROM master
UNION ALL SELECT 'gold_supplier_quality_metrics', count(*) FROM quality_metrics
UNION ALL SELECT 'gold_supplier_spend_summary', count(*) FROM spend
UNION ALL SELECT 'gold_supplier_category_analytics', count(*) FROM category_cells
UNION ALL SELECT 'gold_ml_supplier_features', count(*) FROM features
