-- Current version of every invoice line and the number of distinct extracts.
SELECT invoice_id_line, extract_timestamp, net_revenue, cost_to_serve,
    count(DISTINCT extract_timestamp) OVER (PARTITION BY invoice_id_line) AS versions
FROM sales_ledger
QUALIFY row_number() OVER (PARTITION BY invoice_id_line ORDER BY extract_timestamp DESC) = 1
