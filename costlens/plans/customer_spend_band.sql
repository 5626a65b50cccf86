-- Total net revenue and spend band per customer.
WITH dl AS (SELECT DISTINCT * FROM distribution_ledger),
r AS (SELECT bill_to_customer_id, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue FROM dl GROUP BY ALL)
SELECT bill_to_customer_id, net_revenue, CASE WHEN net_revenue IS NULL THEN NULL WHEN net_revenue <= 500000 THEN '$0-$500k'
        WHEN net_revenue < 1000000 THEN '$501k-$999k' WHEN net_revenue <= 2500000 THEN '$1M-$2.5M' ELSE '>$2.5M' END AS net_customer_spend FROM r
