-- Inside or outside sales per line.
WITH dl AS (SELECT DISTINCT * FROM distribution_ledger)
SELECT invoice_id_line, outside_sales_id,
    CASE WHEN outside_sales_id IS NOT NULL THEN 'Inside Sales' ELSE 'Outside Sales' END AS sales_account_type
FROM dl
