WITH dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM vendor_snapshots)
),
seen AS (
    SELECT DISTINCT s.* EXCLUDE (src_file, landed_at), d.number, d.next_date FROM vendor_snapshots s JOIN dates d USING (snapshot_date)
),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY vendor_no, vendor_name, email_address, phone, billing_address, city, region, country,
        category_name, annual_spend, currency, tax_id ORDER BY number) AS run
    FROM seen
),
versions AS (
    SELECT vendor_no, vendor_name, email_address, phone, billing_address, city, region, country, category_name, annual_spend, currency, tax_id,
        min(snapshot_date) AS valid_from, max(number) AS last_number
    FROM runs
    GROUP BY run, vendor_no, vendor_name, email_address, phone, billing_address, city, region, country, category_name, annual_spend, currency, tax_id
)
SELECT vendor_no, valid_from, next_date AS valid_to, next_date IS NULL AS is_current,
    vendor_name, email_address, phone, billing_address, city, region, country, category_name, annual_spend, currency, tax_id
FROM versions JOIN dates ON number = last_number
