-- Pairs with more than one channel before and after harmonising.
WITH cur AS (
    SELECT * FROM sales_ledger
    QUALIFY row_number() OVER (PARTITION BY invoice_id_line ORDER BY extract_timestamp DESC) = 1
),
win AS (
    SELECT * FROM cur
    WHERE invoice_date >= CAST((SELECT max(invoice_date) FROM cur) - INTERVAL 24 MONTH AS DATE)
      AND ibp_group_2_text <> 'Production/WIP'
),
base AS (
    SELECT invoice_id_line,
        l3_customer_name AS l3_customer, product_distance_zone AS product_distance,
        primary_production_plant_name AS production_plant, fulfillment_facility_name AS fulfillment_warehouse,
        ibp_group_2_text AS product_type, kosher_indicator, organic_indicator, non_gmo_indicator AS gmo_indicator,
        lactose_free_indicator AS lactose_indicator, product_brand_type_text AS brand, asset_type AS packaging,
        distribution_channel_text AS distribution_channel, order_type_dairy_cheese AS order_type,
        invoice_date, calendar_date, fiscal_year,
        CAST(cost_to_serve AS DECIMAL(38,2)) AS cost_to_serve,
        CAST(tier_2_total AS DECIMAL(38,2)) AS tier_2,
        CAST(tier_3_total AS DECIMAL(38,2)) AS tier_3,
        CAST(tier_2_total + tier_3_total AS DECIMAL(38,2)) AS tier_2_3,
        CAST(enterprise_profit AS DECIMAL(38,2)) AS enterprise_profit,
        CAST(interplant_freight_allocation + wh_handling_interplant_allocation AS DECIMAL(38,2)) AS interplant_logistics,
        CAST(plant_ops_non_value_allocation + plant_ops_filling_packaging_allocation
             + plant_ops_production_processing_allocation + plant_ops_milk_receiving_allocation
             + plant_ops_testing_allocation AS DECIMAL(38,2)) AS plant_ops,
        CAST(net_revenue AS DECIMAL(38,2)) AS net_revenue,
        order_quantity_pounds AS lbs
    FROM win
),
ml AS (
    SELECT *,
        CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN 0.0 ELSE CAST(cost_to_serve AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS cost_to_serve_pct_sales,
        CASE WHEN lbs IS NULL OR lbs = 0 THEN 0.0 ELSE CAST(cost_to_serve AS DOUBLE) / CAST(lbs AS DOUBLE) END AS cost_to_serve_per_lb,
        CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN 0.0 ELSE CAST(tier_2 AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS tier_2_pct_sales,
        CASE WHEN lbs IS NULL OR lbs = 0 THEN 0.0 ELSE CAST(tier_2 AS DOUBLE) / CAST(lbs AS DOUBLE) END AS tier_2_per_lb,
        CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN 0.0 ELSE CAST(tier_3 AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS tier_3_pct_sales,
        CASE WHEN lbs IS NULL OR lbs = 0 THEN 0.0 ELSE CAST(tier_3 AS DOUBLE) / CAST(lbs AS DOUBLE) END AS tier_3_per_lb,
        CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN 0.0 ELSE CAST(tier_2_3 AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS tier_2_3_pct_sales,
        CASE WHEN lbs IS NULL OR lbs = 0 THEN 0.0 ELSE CAST(tier_2_3 AS DOUBLE) / CAST(lbs AS DOUBLE) END AS tier_2_3_per_lb,
        CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN 0.0 ELSE CAST(enterprise_profit AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS enterprise_profit_pct_sales,
        CASE WHEN lbs IS NULL OR lbs = 0 THEN 0.0 ELSE CAST(enterprise_profit AS DOUBLE) / CAST(lbs AS DOUBLE) END AS enterprise_profit_per_lb,
        CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN 0.0 ELSE CAST(interplant_logistics AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS interplant_logistics_pct_sales,
        CASE WHEN lbs IS NULL OR lbs = 0 THEN 0.0 ELSE CAST(interplant_logistics AS DOUBLE) / CAST(lbs AS DOUBLE) END AS interplant_logistics_per_lb,
        CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN 0.0 ELSE CAST(plant_ops AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS plant_ops_pct_sales,
        CASE WHEN lbs IS NULL OR lbs = 0 THEN 0.0 ELSE CAST(plant_ops AS DOUBLE) / CAST(lbs AS DOUBLE) END AS plant_ops_per_lb,
        CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN 0.0 ELSE CAST(net_revenue AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS net_revenue_pct_sales,
        CASE WHEN lbs IS NULL OR lbs = 0 THEN 0.0 ELSE CAST(net_revenue AS DOUBLE) / CAST(lbs AS DOUBLE) END AS net_revenue_per_lb
    FROM base
),
ex AS (SELECT * FROM ml WHERE NOT coalesce(
        (order_type = 'Dairy Foods' AND product_type = 'Production/WIP')
        OR (order_type = 'Cheese' AND product_type = 'Milk Protein Concentrate(MPC)')
        OR (order_type = 'Cheese' AND product_type = 'NULL')
        OR (order_type = 'Cheese' AND product_type = 'Sour Cream'), TRUE)),
cnt AS (
    SELECT l3_customer, product_type, distribution_channel, count(*) AS c FROM ex GROUP BY ALL
),
dom AS (
    SELECT l3_customer, product_type, distribution_channel AS dominant FROM cnt
    QUALIFY row_number() OVER (PARTITION BY l3_customer, product_type
                               ORDER BY c DESC, distribution_channel ASC NULLS FIRST) = 1
),
hm AS (
    SELECT ex.* REPLACE (dom.dominant AS distribution_channel)
    FROM ex LEFT JOIN dom
      ON ex.l3_customer IS NOT DISTINCT FROM dom.l3_customer AND ex.product_type IS NOT DISTINCT FROM dom.product_type
)
SELECT 'before' AS stage, l3_customer, product_type, count(DISTINCT distribution_channel) AS num_channels
FROM ex GROUP BY ALL HAVING count(DISTINCT distribution_channel) > 1
UNION ALL
SELECT 'after' AS stage, l3_customer, product_type, count(DISTINCT distribution_channel) AS num_channels
FROM hm GROUP BY ALL HAVING count(DISTINCT distribution_channel) > 1
