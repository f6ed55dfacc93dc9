SELECT f.source_name AS source_system, c.row_count, true AS is_present
FROM feed_sources f JOIN (
    SELECT 'gov_registry' AS s, count(*) AS row_count FROM gov_registry
    UNION ALL SELECT 'erp_export', count(*) FROM erp_export
    UNION ALL SELECT 'event_roster', count(*) FROM event_roster
    UNION ALL SELECT 'activity_extract', count(*) FROM activity_extract
    UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
) c ON c.s = f.source_name
