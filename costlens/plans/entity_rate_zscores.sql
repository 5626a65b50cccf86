-- Rates standardised within product type.
WITH dl AS (SELECT DISTINCT * FROM distribution_ledger),
es AS (
    SELECT bill_to_customer_id, price_class, product_type, customer_type, bill_to_customer_name, commodity_code,
        CAST(sum(CASE WHEN is_return = 1 THEN ship_qty ELSE 0 END) AS DECIMAL(38,2)) AS returnqty,
        CAST(sum(CASE WHEN is_return <> 1 THEN ship_qty ELSE 0 END) AS DECIMAL(38,2)) AS Totalqty,
        CAST(sum(CASE WHEN is_return = 1 THEN return_amount ELSE 0 END) AS DECIMAL(38,2)) AS CostOfReturn,
        count(CASE WHEN is_return = 1 THEN 1 END) AS HasReturn,
        CAST(sum(net_revenue) AS DECIMAL(38,2)) AS Sales,
        CAST(sum(variable_transaction_costs) AS DECIMAL(38,2)) AS Tier_1_Costs,
        CAST(sum(semi_variable_transaction_costs) AS DECIMAL(38,2)) AS Tier_2_Costs,
        CAST(sum(cost_to_serve) AS DECIMAL(38,2)) AS Cost_to_Serve_Tiers_1_2
    FROM dl GROUP BY ALL
),
esr AS (
    SELECT *, CASE WHEN Totalqty IS NULL OR Totalqty = 0 THEN 0.0 ELSE CAST(returnqty AS DOUBLE) / CAST(Totalqty AS DOUBLE) * 100 END AS return_rate_pct,
        CASE WHEN Sales IS NULL OR Sales = 0 THEN 0.0 ELSE CAST(Cost_to_Serve_Tiers_1_2 AS DOUBLE) / CAST(Sales AS DOUBLE) * 100 END AS Tiers_1_2_Costs_pct,
        CASE WHEN Sales IS NULL OR Sales = 0 THEN 0.0 ELSE CAST(Tier_2_Costs AS DOUBLE) / CAST(Sales AS DOUBLE) * 100 END AS Tier_2_Costs_pct,
        CAST(Cost_to_Serve_Tiers_1_2 - Tier_1_Costs AS DECIMAL(38,2)) AS Tier_2_Costs1
    FROM es
)
SELECT bill_to_customer_id, price_class, product_type, customer_type, bill_to_customer_name, commodity_code, CASE WHEN return_rate_pct IS NULL OR stddev_samp(return_rate_pct) OVER w IS NULL OR stddev_samp(return_rate_pct) OVER w = 0 THEN 0.0 ELSE (return_rate_pct - avg(return_rate_pct) OVER w) / stddev_samp(return_rate_pct) OVER w END AS z_return_rate_pct, CASE WHEN Tier_2_Costs_pct IS NULL OR stddev_samp(Tier_2_Costs_pct) OVER w IS NULL OR stddev_samp(Tier_2_Costs_pct) OVER w = 0 THEN 0.0 ELSE (Tier_2_Costs_pct - avg(Tier_2_Costs_pct) OVER w) / stddev_samp(Tier_2_Costs_pct) OVER w END AS z_Tier_2_Costs_pct, CASE WHEN Tiers_1_2_Costs_pct IS NULL OR stddev_samp(Tiers_1_2_Costs_pct) OVER w IS NULL OR stddev_samp(Tiers_1_2_Costs_pct) OVER w = 0 THEN 0.0 ELSE (Tiers_1_2_Costs_pct - avg(Tiers_1_2_Costs_pct) OVER w) / stddev_samp(Tiers_1_2_Costs_pct) OVER w END AS z_Tiers_1_2_Costs_pct
FROM esr WINDOW w AS (PARTITION BY product_type)
