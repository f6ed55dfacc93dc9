-- uses _records
, pairs AS (
    SELECT master_supplier_id, record_rank, unnest(['email_clean', 'phone_digits', 'state_clean', 'category_standardized', 'tax_id_clean']) AS field,
        unnest([email_clean, phone_digits, state_clean, category_standardized, tax_id_clean]) AS value
    FROM ranked
),
compared AS (
    SELECT p.master_supplier_id, p.field, s.value AS surviving_value, p.value,
        coalesce(trim(p.value) <> '', false) AS given
    FROM pairs p JOIN pairs s ON s.master_supplier_id = p.master_supplier_id AND s.field = p.field AND s.record_rank = 1
),
alternatives AS (
    SELECT master_supplier_id, field, value, count(*) AS n FROM compared
    WHERE given AND value IS DISTINCT FROM surviving_value GROUP BY ALL
)
SELECT c.master_supplier_id, c.field, any_value(c.surviving_value) AS surviving_value, count(*) FILTER (given) AS given_count,
    count(*) FILTER (given AND value IS DISTINCT FROM surviving_value) AS conflict_count,
    (SELECT first(a.value ORDER BY a.n DESC, a.value) FROM alternatives a
     WHERE a.master_supplier_id = c.master_supplier_id AND a.field = c.field) AS leading_alternative
FROM compared c GROUP BY c.master_supplier_id, c.field
