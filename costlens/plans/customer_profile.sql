-- One profile row per customer.
WITH dl AS (SELECT DISTINCT * FROM distribution_ledger),
r AS (
    SELECT bill_to_customer_id, count(DISTINCT ledger_id) AS order_count, count(DISTINCT product_id) AS sku_count,
        count(DISTINCT commodity_code) AS commodity_count,
        CASE WHEN count(CASE WHEN is_return = 1 THEN 1 END) > 0 THEN count(DISTINCT CASE WHEN is_return = 1 THEN ledger_id END) END AS return_order_count,
        CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
        CAST(count(CASE WHEN outside_sales_id IS NULL THEN 1 END) AS DOUBLE) / count(*) AS outside_share
    FROM dl GROUP BY ALL
)
SELECT bill_to_customer_id, order_count, sku_count, commodity_count, return_order_count, net_revenue,
    CASE WHEN net_revenue IS NULL THEN NULL WHEN net_revenue <= 500000 THEN '$0-$500k'
        WHEN net_revenue < 1000000 THEN '$501k-$999k' WHEN net_revenue <= 2500000 THEN '$1M-$2.5M' ELSE '>$2.5M' END AS net_customer_spend, outside_share
FROM r
