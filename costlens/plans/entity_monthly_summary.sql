-- Entity summary per invoice month.
WITH dl AS (SELECT DISTINCT * FROM distribution_ledger),
em AS (
    SELECT invoice_month, bill_to_customer_id, price_class, product_type, customer_type, bill_to_customer_name, commodity_code,
        CAST(sum(ship_qty) AS DECIMAL(38,2)) AS Totalqty,
        CAST(sum(CASE WHEN is_return = 1 THEN ship_qty ELSE 0 END) AS DECIMAL(38,2)) AS returnqty,
        CAST(sum(CASE WHEN is_return = 1 THEN return_amount ELSE 0 END) AS DECIMAL(38,2)) AS CostOfReturn,
        CAST(sum(cost_to_serve) AS DECIMAL(38,2)) AS Cost_to_Serve_Tiers_1_2,
        CAST(sum(net_revenue) AS DECIMAL(38,2)) AS Sales,
        CAST(sum(variable_transaction_costs) AS DECIMAL(38,2)) AS Tier_1_Costs,
        CAST(sum(semi_variable_transaction_costs) AS DECIMAL(38,2)) AS Tier_2_Costs,
        count(CASE WHEN is_return = 1 THEN 1 END) AS countofreturntransactions,
        count(*) AS countoftransactions
    FROM dl GROUP BY ALL
),
emr AS (
    SELECT *, CASE WHEN Totalqty IS NULL OR Totalqty = 0 THEN 0.0 ELSE CAST(returnqty AS DOUBLE) / CAST(Totalqty AS DOUBLE) * 100 END AS return_rate_pct,
        CASE WHEN countoftransactions IS NULL OR countoftransactions = 0 THEN 0.0 ELSE CAST(countofreturntransactions AS DOUBLE) / CAST(countoftransactions AS DOUBLE) * 100 END AS return_transaction_pct,
        CASE WHEN Sales IS NULL OR Sales = 0 THEN 0.0 ELSE CAST(Cost_to_Serve_Tiers_1_2 AS DOUBLE) / CAST(Sales AS DOUBLE) * 100 END AS Tiers_1_2_Costs_pct,
        CAST(Cost_to_Serve_Tiers_1_2 - Tier_1_Costs AS DECIMAL(38,2)) AS Tier_2_Costs1,
        CASE WHEN Sales IS NULL OR Sales = 0 THEN 0.0 ELSE CAST(Tier_2_Costs AS DOUBLE) / CAST(Sales AS DOUBLE) * 100 END AS Tier_2_Costs_pct
    FROM em
)
SELECT * FROM emr
