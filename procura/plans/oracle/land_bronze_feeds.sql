SELECT f.source_name AS source_system, f.source_priority, c.rows_landed, c.files_landed
FROM feed_sources f JOIN (
    SELECT 'gov_registry' AS s, count(*) AS rows_landed, count(DISTINCT src_file) AS files_landed FROM gov_registry
    UNION ALL SELECT 'erp_export', count(*), count(DISTINCT src_file) FROM erp_export
    UNION ALL SELECT 'event_roster', count(*), count(DISTINCT src_file) FROM event_roster
    UNION ALL SELECT 'activity_extract', count(*), count(DISTINCT src_file) FROM activity_extract
    UNION ALL SELECT 'purchase_orders', count(*), count(DISTINCT src_file) FROM purchase_orders
) c ON c.s = f.source_name
