-- uses _records
, evidence AS (
    SELECT *, 1 AS strength, 'phone' AS kind, phone_digits AS key FROM keyed WHERE phone_is_valid
    UNION ALL SELECT *, 2, 'email', email_clean FROM keyed WHERE email_is_valid
    UNION ALL SELECT *, 3, 'name_city_state', supplier_name_match_key || ':' || city_clean || ':' || state_clean FROM keyed
    UNION ALL SELECT *, 4, 'name', supplier_name_match_key FROM keyed
),
matches AS (
    SELECT l.record_hash AS lead_hash, l.strength, l.kind, v.record_hash AS vendor_hash, v.supplier_name_clean AS vendor_name,
        v.completeness_score, v.ingestion_timestamp
    FROM evidence l JOIN evidence v ON l.kind = v.kind AND l.key = v.key
    WHERE l.source_system = 'event_roster' AND v.source_system = 'erp_export'
),
strongest AS (
    SELECT * FROM matches m WHERE strength = (SELECT min(strength) FROM matches n WHERE n.lead_hash = m.lead_hash)
),
best AS (
    SELECT lead_hash, any_value(kind) AS kind, count(DISTINCT vendor_hash) AS vendor_count,
        first(vendor_hash ORDER BY completeness_score DESC, ingestion_timestamp DESC, vendor_hash) AS vendor_hash,
        first(vendor_name ORDER BY completeness_score DESC, ingestion_timestamp DESC, vendor_hash) AS vendor_name
    FROM strongest GROUP BY lead_hash
)
SELECT l.record_hash AS lead_hash, l.supplier_name_clean, l.event_name, coalesce(b.kind, 'none') AS match_kind,
    coalesce(b.vendor_count, 0) AS vendor_count, b.vendor_hash, b.vendor_name
FROM (SELECT DISTINCT record_hash, supplier_name_clean, event_name FROM keyed WHERE source_system = 'event_roster') l
LEFT JOIN best b ON b.lead_hash = l.record_hash
