-- Month-over-month change of cost to serve per customer and its mean over the last 6 present months.
WITH dl AS (SELECT DISTINCT * FROM distribution_ledger),
m AS (SELECT bill_to_customer_id, invoice_month, CAST(sum(cost_to_serve) AS DECIMAL(38,2)) AS monthly FROM dl GROUP BY ALL),
p AS (SELECT *, CASE WHEN invoice_month IS NOT NULL THEN lag(monthly) OVER (PARTITION BY bill_to_customer_id ORDER BY invoice_month NULLS LAST) END AS prev_month_cost FROM m),
c AS (SELECT *, CASE WHEN prev_month_cost IS NULL OR prev_month_cost = 0 THEN NULL
                ELSE (CAST(monthly AS DOUBLE) - CAST(prev_month_cost AS DOUBLE)) / CAST(prev_month_cost AS DOUBLE) * 100 END AS mom_change FROM p)
SELECT bill_to_customer_id, invoice_month AS year_month, monthly, prev_month_cost, mom_change,
    CASE WHEN invoice_month IS NOT NULL THEN avg(mom_change) OVER (PARTITION BY bill_to_customer_id ORDER BY invoice_month NULLS LAST ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS cost_to_serve_6m_change
FROM c
