-- uses _records
SELECT t.category_standardized, CAST(t.spend_rank AS INTEGER) AS spend_rank, t.master_supplier_id,
       m.supplier_name, t.category_spend
FROM (
    SELECT category_standardized, master_supplier_id, category_spend,
           row_number() OVER (PARTITION BY category_standardized
                              ORDER BY category_spend DESC, master_supplier_id ASC) AS spend_rank
    FROM (
        SELECT category_standardized, master_supplier_id,
               CAST(coalesce(sum(CAST(annual_spend_amount AS DECIMAL(38, 10))), 0) AS DOUBLE) AS category_spend
        FROM keyed WHERE category_standardized IS NOT NULL
        GROUP BY category_standardized, master_supplier_id
    )
) t JOIN master m USING (master_supplier_id)
WHERE t.spend_rank <= 5
