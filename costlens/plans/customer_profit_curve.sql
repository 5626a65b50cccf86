-- Customers ranked by enterprise profit, with the profit accumulated up to each rank.
WITH lines AS (
    SELECT DISTINCT ON (invoice_id_line) bill_to_customer_id, net_revenue, enterprise_profit FROM distribution_ledger
),
customers AS (
    SELECT bill_to_customer_id, CAST(sum(coalesce(net_revenue, 0)) AS DECIMAL(38,2)) AS net_revenue,
        CAST(sum(coalesce(enterprise_profit, 0)) AS DECIMAL(38,2)) AS enterprise_profit
    FROM lines GROUP BY bill_to_customer_id
),
ranked AS (
    SELECT *, row_number() OVER w AS profit_rank, CAST(sum(enterprise_profit) OVER w AS DECIMAL(38,2)) AS cumulative_profit
    FROM customers
    WINDOW w AS (ORDER BY enterprise_profit DESC, bill_to_customer_id NULLS FIRST ROWS UNBOUNDED PRECEDING)
)
SELECT *, CAST(cumulative_profit AS DOUBLE) / nullif(CAST(sum(enterprise_profit) OVER () AS DOUBLE), 0) * 100 AS cumulative_profit_pct,
    CAST(profit_rank AS DOUBLE) / count(*) OVER () * 100 AS cumulative_customer_pct
FROM ranked
