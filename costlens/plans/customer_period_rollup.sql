-- Totals over the last 3, 6, 12 months and year to date per customer.
WITH dl AS (SELECT DISTINCT * FROM distribution_ledger),
a AS (SELECT max(invoice_date) AS d, date_trunc('month', max(invoice_date)) AS ms FROM dl),
tagged AS (
    SELECT dl.*, p.time_period FROM dl, a,
    (VALUES ('L3', 2), ('L6', 5), ('L12', 11)) AS p(time_period, back)
    WHERE dl.invoice_date >= CAST(a.ms - to_months(p.back) AS DATE) AND dl.invoice_date <= a.d
    UNION ALL
    SELECT dl.*, 'YTD' AS time_period FROM dl, a
    WHERE dl.invoice_date >= CAST(date_trunc('year', a.d) AS DATE) AND dl.invoice_date <= a.d
),
s AS (SELECT bill_to_customer_id, time_period, CAST(sum(ship_qty) AS DECIMAL(38,2)) AS ship_qty, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue, CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs, CAST(sum(cost_to_serve) AS DECIMAL(38,2)) AS cost_to_serve, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit, CAST(sum(enterprise_profit) AS DECIMAL(38,2)) AS enterprise_profit FROM tagged GROUP BY ALL)
SELECT *, CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN 0.0 ELSE CAST(cost_to_serve AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS cost_to_serve_pct FROM s
