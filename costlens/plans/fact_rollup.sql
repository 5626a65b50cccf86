-- Fact sums and mean prices per customer and product category.
WITH dl AS (SELECT DISTINCT * FROM distribution_ledger)
SELECT bill_to_customer_id, product_type AS product_category, CAST(sum(ship_qty) AS DECIMAL(38,2)) AS order_quantity, CAST(sum(return_amount) AS DECIMAL(38,2)) AS returns_cost, CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs, CAST(sum(price_override_cost) AS DECIMAL(38,2)) AS price_override_cost, CAST(sum(variable_transaction_costs) AS DECIMAL(38,2)) AS tier_1_cost, CAST(sum(semi_variable_transaction_costs) AS DECIMAL(38,2)) AS tier_2_cost, CAST(sum(semi_fixed_systemic_costs) AS DECIMAL(38,2)) AS tier_3_cost, CAST(sum(fixed_systemic_costs) AS DECIMAL(38,2)) AS tier_4_cost, CAST(sum(cost_to_serve) AS DECIMAL(38,2)) AS cost_to_serve, CAST(sum(tier_1_costs_less_cogs) AS DECIMAL(38,2)) AS tier_1_cost_less_cogs, CAST(sum(return_handling_ops_labor) AS DECIMAL(38,2)) AS return_handling_labor_cost, CAST(sum(return_freight) AS DECIMAL(38,2)) AS return_freight_cost, CAST(sum(handling_ops_labor) AS DECIMAL(38,2)) AS order_handling_cost, CAST(sum(enterprise_profit) AS DECIMAL(38,2)) AS net_enterprise_profit, CAST(sum(profit_post_tier_2) AS DECIMAL(38,2)) AS enterprise_profit, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
    avg(CAST(unit_price AS DOUBLE)) AS actual_pricing, avg(CAST(system_unit_price AS DOUBLE)) AS system_pricing
FROM dl GROUP BY bill_to_customer_id, product_type
