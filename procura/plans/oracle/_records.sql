canonical AS (
    SELECT c.source_system, f.source_priority, c.ingestion_timestamp, c.raw_file_name,
           c.supplier_name, c.email, c.phone, c.address, c.city, c.state, c.country, c.category, c.naics_code,
           c.tax_id, c.annual_spend, c.currency, c.event_name, c.small_business_flag, c.activity_count,
           c.last_activity_date, c.risk_signal, c.po_id, c.order_date, c.delivery_date, c.order_status,
           c.quantity, c.unit_price, c.negotiated_price, c.defective_units, c.compliance_status,
           f.record_type
    FROM (
        SELECT 'gov_registry' AS source_system, landed_at AS ingestion_timestamp, src_file AS raw_file_name,
               legal_business_name AS supplier_name, vendor_email AS email, vendor_phone AS phone,
               street_address AS address, city_name AS city, state_code AS state, country_code AS country,
               vendor_category AS category, naics AS naics_code, tax_identifier AS tax_id, small_business_flag
        FROM gov_registry
        UNION ALL BY NAME
        SELECT 'erp_export' AS source_system, landed_at AS ingestion_timestamp, src_file AS raw_file_name,
               vendor_name AS supplier_name, email_address AS email, phone, billing_address AS address, city,
               region AS state, country, category_name AS category, tax_id,
               CAST(annual_spend AS VARCHAR) AS annual_spend, currency
        FROM erp_export
        UNION ALL BY NAME
        SELECT 'event_roster' AS source_system, landed_at AS ingestion_timestamp, src_file AS raw_file_name,
               company_name AS supplier_name, contact_email AS email, phone_number AS phone, address, city,
               state, country, category, naics_code, event_name
        FROM event_roster
        UNION ALL BY NAME
        SELECT 'activity_extract' AS source_system, landed_at AS ingestion_timestamp, src_file AS raw_file_name,
               activity_supplier_name AS supplier_name, activity_email AS email, activity_phone AS phone,
               city, state, country, CAST(activity_count AS VARCHAR) AS activity_count, last_activity_date,
               risk_signal
        FROM activity_extract
        UNION ALL BY NAME
        SELECT 'purchase_orders' AS source_system, landed_at AS ingestion_timestamp, src_file AS raw_file_name,
               Supplier AS supplier_name, Item_Category AS category, PO_ID AS po_id,
               Order_Date AS order_date, Delivery_Date AS delivery_date, Order_Status AS order_status,
               Quantity AS quantity, Unit_Price AS unit_price, Negotiated_Price AS negotiated_price,
               Defective_Units AS defective_units, Compliance AS compliance_status
        FROM purchase_orders
    ) c
    JOIN feed_sources f ON f.source_name = c.source_system
),
cleaned AS (
    SELECT c.*,
        array_to_string(list_transform(string_split(lower(trim(regexp_replace(supplier_name, '_+', ' ', 'g'))), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ') AS supplier_name_clean,
        nullif(array_to_string(list_transform(list_filter(
            string_split(regexp_replace(upper(supplier_name), '[^A-Z0-9 ]', ' ', 'g'), ' '),
            lambda w: w <> '' AND NOT list_contains(
                ['INC', 'INCORPORATED', 'LLC', 'LTD', 'LIMITED', 'CORP', 'CORPORATION', 'CO', 'COMPANY'], w)),
            lambda w: CASE WHEN w IN ('TECHNOLOGY', 'TECHNOLOGIES') THEN 'TECH' ELSE w END), ' '), '')
            AS supplier_name_normalized,
        lower(trim(email)) AS email_clean,
        regexp_replace(phone, '[^0-9]', '', 'g') AS phone_all_digits,
        array_to_string(list_transform(string_split(lower(trim(regexp_replace(address, '\s+', ' ', 'g'))), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ') AS address_clean,
        array_to_string(list_transform(string_split(lower(trim(city)), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ') AS city_clean,
        upper(trim(state)) AS state_clean,
        CASE WHEN upper(trim(country)) IN ('USA', 'UNITED STATES') THEN 'US' ELSE upper(trim(country)) END
            AS country_clean,
        coalesce(a.display_name, array_to_string(list_transform(string_split(lower(trim(category)), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ')) AS category_standardized,
        regexp_replace(naics_code, '[^0-9]', '', 'g') AS naics_code_clean,
        upper(trim(tax_id)) AS tax_id_clean,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN CAST(trim(quantity) AS DOUBLE) END AS quantity_ordered,
        CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN CAST(trim(unit_price) AS DOUBLE) END AS unit_price_amount,
        CASE WHEN regexp_full_match(negotiated_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN CAST(trim(negotiated_price) AS DOUBLE) END AS negotiated_price_amount,
        CASE WHEN regexp_full_match(defective_units, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN CAST(trim(defective_units) AS DOUBLE) END AS defective_units_count,
        CASE WHEN regexp_full_match(annual_spend, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN CAST(trim(annual_spend) AS DOUBLE) END AS stated_spend,
        CASE WHEN regexp_full_match(activity_count, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN TRY_CAST(trunc(CAST(trim(activity_count) AS DOUBLE)) AS INTEGER) END AS activity_count_typed,
        CASE WHEN regexp_full_match(order_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
             THEN TRY_CAST(trim(order_date) AS DATE) END AS order_date_typed,
        CASE WHEN regexp_full_match(delivery_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
             THEN TRY_CAST(trim(delivery_date) AS DATE) END AS delivery_date_typed,
        CASE WHEN regexp_full_match(last_activity_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
             THEN TRY_CAST(trim(last_activity_date) AS DATE) END AS last_activity_date_typed,
        array_to_string(list_transform(string_split(lower(trim(order_status)), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ') AS order_status_clean,
        array_to_string(list_transform(string_split(lower(trim(compliance_status)), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ') AS compliance_status_clean,
        sha256(concat_ws(chr(31), coalesce(source_system, chr(0)), coalesce(supplier_name, chr(0)),
            coalesce(email, chr(0)), coalesce(phone, chr(0)), coalesce(address, chr(0)), coalesce(city, chr(0)),
            coalesce(state, chr(0)), coalesce(country, chr(0)), coalesce(category, chr(0)),
            coalesce(naics_code, chr(0)), coalesce(tax_id, chr(0)), coalesce(annual_spend, chr(0)),
            coalesce(currency, chr(0)), coalesce(event_name, chr(0)), coalesce(small_business_flag, chr(0)),
            coalesce(activity_count, chr(0)), coalesce(last_activity_date, chr(0)), coalesce(risk_signal, chr(0)),
            coalesce(po_id, chr(0)), coalesce(order_date, chr(0)), coalesce(delivery_date, chr(0)),
            coalesce(order_status, chr(0)), coalesce(quantity, chr(0)), coalesce(unit_price, chr(0)),
            coalesce(negotiated_price, chr(0)), coalesce(defective_units, chr(0)),
            coalesce(compliance_status, chr(0)))) AS record_hash
    FROM canonical c
    LEFT JOIN category_aliases a ON a.alias = lower(trim(c.category))
),
derived AS (
    SELECT *,
        replace(supplier_name_normalized, ' ', '') AS supplier_name_match_key,
        regexp_full_match(email_clean, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS email_is_valid,
        nullif(CASE WHEN length(phone_all_digits) = 11 AND starts_with(phone_all_digits, '1')
                    THEN phone_all_digits[2:] ELSE phone_all_digits END, '') AS phone_digits,
        regexp_full_match(tax_id_clean, '[0-9]{2}-[0-9]{7}') AS tax_id_is_valid,
        coalesce(stated_spend, quantity_ordered * negotiated_price_amount, quantity_ordered * unit_price_amount)
            AS annual_spend_amount,
        CAST(date_diff('day', order_date_typed, delivery_date_typed) AS INTEGER) AS delivery_days
    FROM cleaned
),
scored AS (
    SELECT *,
        length(phone_digits) = 10 AS phone_is_valid,
        CASE WHEN record_type = 'procurement_transaction' THEN
            (CASE WHEN supplier_name_clean IS NOT NULL AND trim(supplier_name_clean) <> '' THEN 1 ELSE 0 END
             + CASE WHEN category_standardized IS NOT NULL AND trim(category_standardized) <> '' THEN 1 ELSE 0 END
             + CASE WHEN order_date_typed IS NOT NULL THEN 1 ELSE 0 END
             + CASE WHEN annual_spend_amount IS NOT NULL THEN 1 ELSE 0 END
             + CASE WHEN order_status_clean IS NOT NULL AND trim(order_status_clean) <> '' THEN 1 ELSE 0 END)
        ELSE
            (CASE WHEN supplier_name_clean IS NOT NULL AND trim(supplier_name_clean) <> '' THEN 1 ELSE 0 END
             + CASE WHEN email_clean IS NOT NULL AND trim(email_clean) <> '' THEN 1 ELSE 0 END
             + CASE WHEN phone_digits IS NOT NULL AND trim(phone_digits) <> '' THEN 1 ELSE 0 END
             + CASE WHEN city_clean IS NOT NULL AND trim(city_clean) <> '' THEN 1 ELSE 0 END
             + CASE WHEN state_clean IS NOT NULL AND trim(state_clean) <> '' THEN 1 ELSE 0 END
             + CASE WHEN country_clean IS NOT NULL AND trim(country_clean) <> '' THEN 1 ELSE 0 END
             + CASE WHEN category_standardized IS NOT NULL AND trim(category_standardized) <> '' THEN 1 ELSE 0 END
             + CASE WHEN naics_code_clean IS NOT NULL AND trim(naics_code_clean) <> '' THEN 1 ELSE 0 END)
        END AS filled_fields,
        CASE WHEN record_type = 'procurement_transaction' THEN 5 ELSE 8 END AS field_count
    FROM derived
),
recs AS (
    SELECT *,
        floor((20000 * filled_fields + field_count) / (2 * field_count)) / 10000.0 AS completeness_score,
        CASE WHEN risk_signal IS NOT NULL THEN lower(trim(risk_signal))
             WHEN compliance_status_clean = 'No' OR defective_units_count >= 100 THEN 'high'
             WHEN defective_units_count > 0 OR order_status_clean <> 'Delivered' THEN 'medium'
             WHEN po_id IS NOT NULL THEN 'low' END AS risk_signal_derived,
        CASE WHEN phone_is_valid THEN 'phone:' || phone_digits
             WHEN email_is_valid THEN 'email:' || email_clean
             WHEN supplier_name_match_key IS NOT NULL AND city_clean IS NOT NULL AND state_clean IS NOT NULL
                 THEN 'name_city_state:' || supplier_name_match_key || ':' || city_clean || ':' || state_clean
             WHEN supplier_name_match_key IS NOT NULL THEN 'name:' || supplier_name_match_key
             ELSE record_hash END AS dedupe_key
    FROM scored
),
keyed AS (
    SELECT *, sha256(dedupe_key) AS master_supplier_id FROM recs
),
ranked AS (
    SELECT *,
        CAST(row_number() OVER w AS INTEGER) AS record_rank,
        count(*) OVER (PARTITION BY master_supplier_id) AS duplicate_record_count,
        first_value(supplier_name_normalized IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING
            AND UNBOUNDED FOLLOWING) AS master_supplier_name_normalized
    FROM keyed
    WINDOW w AS (PARTITION BY master_supplier_id
                 ORDER BY completeness_score DESC, source_priority ASC, ingestion_timestamp DESC, record_hash ASC)
),
resolved AS (
    SELECT *,
        record_rank = 1 AS is_master_record,
        CASE WHEN supplier_name_normalized IS NULL AND master_supplier_name_normalized IS NULL THEN 0.0
             ELSE floor((20000 * (greatest(length(supplier_name_normalized), length(master_supplier_name_normalized))
                                  - levenshtein(supplier_name_normalized, master_supplier_name_normalized))
                         + greatest(length(supplier_name_normalized), length(master_supplier_name_normalized)))
                        / (2 * greatest(length(supplier_name_normalized), length(master_supplier_name_normalized))))
                  / 100.0 END AS name_similarity
    FROM ranked
),
dedup AS (
    SELECT *,
        CASE WHEN duplicate_record_count = 1 THEN 0.0
             WHEN starts_with(dedupe_key, 'phone:') OR starts_with(dedupe_key, 'email:') THEN 100.0
             ELSE name_similarity END AS duplicate_score
    FROM resolved
),
summary AS (
    SELECT master_supplier_id,
        count(*) AS source_record_count,
        count(DISTINCT source_system) AS source_system_count,
        count(*) AS duplicate_record_count,
        avg(completeness_score) AS avg_completeness_score,
        max(activity_count_typed) AS activity_count,
        max(last_activity_date_typed) AS last_activity_date
    FROM keyed GROUP BY master_supplier_id
),
master AS (
    SELECT d.master_supplier_id, d.supplier_name_clean AS supplier_name, d.supplier_name_normalized, d.email_clean,
        d.phone_digits, d.address_clean, d.city_clean, d.state_clean, d.country_clean, d.category_standardized,
        d.naics_code_clean, d.tax_id_clean, d.small_business_flag, d.risk_signal_derived AS risk_signal,
        d.source_system, 'batch-0001' AS batch_id, s.source_record_count, s.source_system_count,
        s.duplicate_record_count, s.avg_completeness_score, s.activity_count, s.last_activity_date
    FROM dedup d JOIN summary s USING (master_supplier_id)
    WHERE d.record_rank = 1
),
spend AS (
    SELECT master_supplier_id,
        CAST(coalesce(sum(CAST(annual_spend_amount AS DECIMAL(38, 10))), 0) AS DOUBLE) AS total_annual_spend,
        count(DISTINCT currency) AS currency_count,
        max(currency) AS primary_currency
    FROM keyed GROUP BY master_supplier_id
),
features AS (
    SELECT master_supplier_id,
        max(CAST(email_is_valid AS INTEGER)) AS has_valid_email,
        max(CAST(phone_is_valid AS INTEGER)) AS has_valid_phone,
        avg(completeness_score) AS avg_completeness_score,
        count(*) AS duplicate_record_count,
        count(DISTINCT source_system) AS source_system_count,
        CAST(coalesce(sum(CAST(annual_spend_amount AS DECIMAL(38, 10))), 0) AS DOUBLE) AS total_annual_spend,
        coalesce(max(activity_count_typed), 0) AS activity_count,
        max(CASE WHEN risk_signal_derived = 'high' THEN 1 ELSE 0 END) AS has_high_risk_signal
    FROM keyed GROUP BY master_supplier_id
),
category_cells AS (
    SELECT k.category_standardized, k.state_clean,
        count(DISTINCT k.master_supplier_id) AS supplier_count,
        CAST(coalesce(sum(CAST(k.annual_spend_amount AS DECIMAL(38, 10))), 0) AS DOUBLE) AS total_annual_spend,
        avg(k.completeness_score) AS avg_completeness_score,
        max(s.duplicate_record_count) AS max_duplicate_record_count
    FROM keyed k JOIN summary s USING (master_supplier_id)
    GROUP BY k.category_standardized, k.state_clean
)
