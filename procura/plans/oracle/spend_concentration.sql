-- uses _records
, shares AS (
    SELECT master_supplier_id, total_annual_spend,
        row_number() OVER w AS spend_rank,
        sum(CAST(total_annual_spend AS DECIMAL(38, 10))) OVER w AS here,
        sum(CAST(total_annual_spend AS DECIMAL(38, 10))) OVER () AS whole
    FROM spend WHERE total_annual_spend > 0
    WINDOW w AS (ORDER BY total_annual_spend DESC, master_supplier_id)
)
SELECT master_supplier_id, total_annual_spend, spend_rank, CAST(here AS DOUBLE) / CAST(whole AS DOUBLE) AS cumulative_share,
    CASE WHEN spend_rank = 1 OR (here - total_annual_spend) / CAST(whole AS DOUBLE) < 0.8 THEN 'A'
         WHEN (here - total_annual_spend) / CAST(whole AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares
