-- The distribution ledger under canonical names.
SELECT invoice_id_line AS order_line, ledger_id, bill_to_customer_id, bill_to_customer_name, customer_type,
    price_class AS customer_price_class, product_type AS product_category, commodity_code, product_id, invoice_date,
    order_date, is_return, ship_qty AS order_quantity, return_amount AS returns_cost,
    return_code_broad AS return_reason_code, net_revenue, cogs, variable_transaction_costs AS tier_1_cost,
    semi_variable_transaction_costs AS tier_2_cost, semi_fixed_systemic_costs AS tier_3_cost,
    fixed_systemic_costs AS tier_4_cost, cost_to_serve, enterprise_profit AS net_enterprise_profit,
    profit_post_tier_2 AS enterprise_profit, gross_profit, outside_sales_id
FROM distribution_ledger
