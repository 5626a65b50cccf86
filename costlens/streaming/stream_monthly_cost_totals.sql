-- Monthly totals per customer group over the current version of every line.
WITH cur AS (
    SELECT * FROM sales_ledger
    QUALIFY row_number() OVER (PARTITION BY invoice_id_line ORDER BY extract_timestamp DESC) = 1
)
SELECT l3_customer_name AS l3_customer, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
    CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue, CAST(sum(cost_to_serve) AS DECIMAL(38,2)) AS cost_to_serve,
    count(*) AS lines
FROM cur GROUP BY ALL
