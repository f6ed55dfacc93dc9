SELECT DISTINCT * FROM purchase_orders
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY PO_ID)
