-- Date coverage of the current ledger and of the 24-month window.
WITH cur AS (
    SELECT * FROM sales_ledger
    QUALIFY row_number() OVER (PARTITION BY invoice_id_line ORDER BY extract_timestamp DESC) = 1
),
b AS (SELECT min(invoice_date) AS min_date, max(invoice_date) AS max_date,
             CAST(max(invoice_date) - INTERVAL 24 MONTH AS DATE) AS window_start FROM cur)
SELECT b.min_date, b.max_date, b.window_start,
    (SELECT count(*) FROM cur WHERE invoice_date >= b.window_start) AS window_lines,
    (SELECT min(invoice_date) FROM cur WHERE invoice_date >= b.window_start) AS window_min_date
FROM b
