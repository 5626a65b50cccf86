-- t_sales_metric: lower medians (4 places, half up) and totals per grain, order type and fiscal year, plus 'All'.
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
keyed AS (
    SELECT coalesce(l3_customer, 'UNKNOWN') AS l3_customer, coalesce(product_distance, 'UNKNOWN') AS product_distance, coalesce(production_plant, 'UNKNOWN') AS production_plant, coalesce(fulfillment_warehouse, 'UNKNOWN') AS fulfillment_warehouse, coalesce(product_type, 'UNKNOWN') AS product_type, CASE WHEN CAST(kosher_indicator AS VARCHAR) = '1' THEN 'Kosher' WHEN CAST(kosher_indicator AS VARCHAR) = '0' THEN 'Non - Kosher' ELSE 'Other' END AS kosher_indicator, CASE WHEN CAST(organic_indicator AS VARCHAR) = '1' THEN 'Organic' WHEN CAST(organic_indicator AS VARCHAR) = '0' THEN 'Non - Organic' ELSE 'Other' END AS organic_indicator, CASE WHEN CAST(gmo_indicator AS VARCHAR) = '1' THEN 'Non - GMO' WHEN CAST(gmo_indicator AS VARCHAR) = '0' THEN 'GMO' ELSE 'Other' END AS gmo_indicator, CASE WHEN CAST(lactose_indicator AS VARCHAR) = '1' THEN 'Lactose - Free' WHEN CAST(lactose_indicator AS VARCHAR) = '0' THEN 'Contains Lactose' ELSE 'Other' END AS lactose_indicator, coalesce(brand, 'UNKNOWN') AS brand, coalesce(packaging, 'UNKNOWN') AS packaging, coalesce(order_type, 'UNKNOWN') AS order_type, CAST(fiscal_year AS VARCHAR) AS fy, cost_to_serve, tier_2, tier_3, tier_2_3, enterprise_profit, interplant_logistics, plant_ops, net_revenue, lbs, CAST(cost_to_serve AS DOUBLE) AS cost_to_serve, CAST(cost_to_serve_pct_sales AS DOUBLE) AS cost_to_serve_pct_sales, CAST(cost_to_serve_per_lb AS DOUBLE) AS cost_to_serve_per_lb, CAST(tier_2 AS DOUBLE) AS tier_2, CAST(tier_2_pct_sales AS DOUBLE) AS tier_2_pct_sales, CAST(tier_2_per_lb AS DOUBLE) AS tier_2_per_lb, CAST(tier_3 AS DOUBLE) AS tier_3, CAST(tier_3_pct_sales AS DOUBLE) AS tier_3_pct_sales, CAST(tier_3_per_lb AS DOUBLE) AS tier_3_per_lb, CAST(tier_2_3 AS DOUBLE) AS tier_2_3, CAST(tier_2_3_pct_sales AS DOUBLE) AS tier_2_3_pct_sales, CAST(tier_2_3_per_lb AS DOUBLE) AS tier_2_3_per_lb, CAST(enterprise_profit AS DOUBLE) AS enterprise_profit, CAST(enterprise_profit_pct_sales AS DOUBLE) AS enterprise_profit_pct_sales, CAST(enterprise_profit_per_lb AS DOUBLE) AS enterprise_profit_per_lb, CAST(interplant_logistics AS DOUBLE) AS interplant_logistics, CAST(interplant_logistics_pct_sales AS DOUBLE) AS interplant_logistics_pct_sales, CAST(interplant_logistics_per_lb AS DOUBLE) AS interplant_logistics_per_lb, CAST(plant_ops AS DOUBLE) AS plant_ops, CAST(plant_ops_pct_sales AS DOUBLE) AS plant_ops_pct_sales, CAST(plant_ops_per_lb AS DOUBLE) AS plant_ops_per_lb, CAST(net_revenue AS DOUBLE) AS net_revenue, CAST(net_revenue_per_lb AS DOUBLE) AS net_revenue_per_lb
    FROM ml
),
lv AS (
    SELECT *, fy AS fiscal_year FROM keyed WHERE fy IS NOT NULL
    UNION ALL
    SELECT *, 'All' AS fiscal_year FROM keyed
),
tot AS (
    SELECT l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, order_type, fiscal_year,
    CAST(round(sum(cost_to_serve), 0) AS DECIMAL(38,0)) AS cost_to_serve_sum,
    CAST(round(sum(tier_2), 0) AS DECIMAL(38,0)) AS tier_2_sum,
    CAST(round(sum(tier_3), 0) AS DECIMAL(38,0)) AS tier_3_sum,
    CAST(round(sum(tier_2_3), 0) AS DECIMAL(38,0)) AS tier_2_3_sum,
    CAST(round(sum(enterprise_profit), 0) AS DECIMAL(38,0)) AS enterprise_profit_sum,
    CAST(round(sum(interplant_logistics), 0) AS DECIMAL(38,0)) AS interplant_logistics_sum,
    CAST(round(sum(plant_ops), 0) AS DECIMAL(38,0)) AS plant_ops_sum,
    CAST(round(sum(net_revenue), 0) AS DECIMAL(38,0)) AS net_revenue_sum,
    CAST(round(sum(lbs), 0) AS DECIMAL(38,0)) AS order_qty_lbs,
    count(*) AS order_frequency
    FROM lv GROUP BY ALL
),
lng AS (
    UNPIVOT (SELECT l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, order_type, fiscal_year, cost_to_serve, cost_to_serve_pct_sales, cost_to_serve_per_lb, tier_2, tier_2_pct_sales, tier_2_per_lb, tier_3, tier_3_pct_sales, tier_3_per_lb, tier_2_3, tier_2_3_pct_sales, tier_2_3_per_lb, enterprise_profit, enterprise_profit_pct_sales, enterprise_profit_per_lb, interplant_logistics, interplant_logistics_pct_sales, interplant_logistics_per_lb, plant_ops, plant_ops_pct_sales, plant_ops_per_lb, net_revenue, net_revenue_per_lb FROM lv)
    ON cost_to_serve, cost_to_serve_pct_sales, cost_to_serve_per_lb, tier_2, tier_2_pct_sales, tier_2_per_lb, tier_3, tier_3_pct_sales, tier_3_per_lb, tier_2_3, tier_2_3_pct_sales, tier_2_3_per_lb, enterprise_profit, enterprise_profit_pct_sales, enterprise_profit_per_lb, interplant_logistics, interplant_logistics_pct_sales, interplant_logistics_per_lb, plant_ops, plant_ops_pct_sales, plant_ops_per_lb, net_revenue, net_revenue_per_lb INTO NAME metric VALUE value
),
rk AS (
    SELECT *, row_number() OVER (PARTITION BY l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, order_type, fiscal_year, metric ORDER BY value) AS rn,
           count(*) OVER (PARTITION BY l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, order_type, fiscal_year, metric) AS n
    FROM lng
),
picked AS (SELECT l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, order_type, fiscal_year, metric, value FROM rk WHERE rn = (n + 1) // 2),
med AS (
    SELECT l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, order_type, fiscal_year,
    max(CASE WHEN metric = 'cost_to_serve' THEN value END) AS cost_to_serve, max(CASE WHEN metric = 'cost_to_serve_pct_sales' THEN value END) AS cost_to_serve_pct_sales, max(CASE WHEN metric = 'cost_to_serve_per_lb' THEN value END) AS cost_to_serve_per_lb, max(CASE WHEN metric = 'tier_2' THEN value END) AS tier_2, max(CASE WHEN metric = 'tier_2_pct_sales' THEN value END) AS tier_2_pct_sales, max(CASE WHEN metric = 'tier_2_per_lb' THEN value END) AS tier_2_per_lb, max(CASE WHEN metric = 'tier_3' THEN value END) AS tier_3, max(CASE WHEN metric = 'tier_3_pct_sales' THEN value END) AS tier_3_pct_sales, max(CASE WHEN metric = 'tier_3_per_lb' THEN value END) AS tier_3_per_lb, max(CASE WHEN metric = 'tier_2_3' THEN value END) AS tier_2_3, max(CASE WHEN metric = 'tier_2_3_pct_sales' THEN value END) AS tier_2_3_pct_sales, max(CASE WHEN metric = 'tier_2_3_per_lb' THEN value END) AS tier_2_3_per_lb, max(CASE WHEN metric = 'enterprise_profit' THEN value END) AS enterprise_profit, max(CASE WHEN metric = 'enterprise_profit_pct_sales' THEN value END) AS enterprise_profit_pct_sales, max(CASE WHEN metric = 'enterprise_profit_per_lb' THEN value END) AS enterprise_profit_per_lb, max(CASE WHEN metric = 'interplant_logistics' THEN value END) AS interplant_logistics, max(CASE WHEN metric = 'interplant_logistics_pct_sales' THEN value END) AS interplant_logistics_pct_sales, max(CASE WHEN metric = 'interplant_logistics_per_lb' THEN value END) AS interplant_logistics_per_lb, max(CASE WHEN metric = 'plant_ops' THEN value END) AS plant_ops, max(CASE WHEN metric = 'plant_ops_pct_sales' THEN value END) AS plant_ops_pct_sales, max(CASE WHEN metric = 'plant_ops_per_lb' THEN value END) AS plant_ops_per_lb, max(CASE WHEN metric = 'net_revenue' THEN value END) AS net_revenue, max(CASE WHEN metric = 'net_revenue_per_lb' THEN value END) AS net_revenue_per_lb
    FROM picked GROUP BY ALL
)
SELECT tot.l3_customer, tot.product_distance, tot.production_plant, tot.fulfillment_warehouse, tot.product_type, tot.kosher_indicator, tot.organic_indicator, tot.gmo_indicator, tot.lactose_indicator, tot.brand, tot.packaging, tot.order_type, tot.fiscal_year,
    sign(med.cost_to_serve) * floor(abs(med.cost_to_serve) * 10000.0 + 0.5) / 10000.0 AS cost_to_serve_median,
    sign(med.cost_to_serve_pct_sales) * floor(abs(med.cost_to_serve_pct_sales) * 10000.0 + 0.5) / 10000.0 AS cost_to_serve_pct_sales_median,
    sign(med.cost_to_serve_per_lb) * floor(abs(med.cost_to_serve_per_lb) * 10000.0 + 0.5) / 10000.0 AS cost_to_serve_per_lb_median,
    sign(med.tier_2) * floor(abs(med.tier_2) * 10000.0 + 0.5) / 10000.0 AS tier_2_median,
    sign(med.tier_2_pct_sales) * floor(abs(med.tier_2_pct_sales) * 10000.0 + 0.5) / 10000.0 AS tier_2_pct_sales_median,
    sign(med.tier_2_per_lb) * floor(abs(med.tier_2_per_lb) * 10000.0 + 0.5) / 10000.0 AS tier_2_per_lb_median,
    sign(med.tier_3) * floor(abs(med.tier_3) * 10000.0 + 0.5) / 10000.0 AS tier_3_median,
    sign(med.tier_3_pct_sales) * floor(abs(med.tier_3_pct_sales) * 10000.0 + 0.5) / 10000.0 AS tier_3_pct_sales_median,
    sign(med.tier_3_per_lb) * floor(abs(med.tier_3_per_lb) * 10000.0 + 0.5) / 10000.0 AS tier_3_per_lb_median,
    sign(med.tier_2_3) * floor(abs(med.tier_2_3) * 10000.0 + 0.5) / 10000.0 AS tier_2_3_median,
    sign(med.tier_2_3_pct_sales) * floor(abs(med.tier_2_3_pct_sales) * 10000.0 + 0.5) / 10000.0 AS tier_2_3_pct_sales_median,
    sign(med.tier_2_3_per_lb) * floor(abs(med.tier_2_3_per_lb) * 10000.0 + 0.5) / 10000.0 AS tier_2_3_per_lb_median,
    sign(med.enterprise_profit) * floor(abs(med.enterprise_profit) * 10000.0 + 0.5) / 10000.0 AS enterprise_profit_median,
    sign(med.enterprise_profit_pct_sales) * floor(abs(med.enterprise_profit_pct_sales) * 10000.0 + 0.5) / 10000.0 AS enterprise_profit_pct_sales_median,
    sign(med.enterprise_profit_per_lb) * floor(abs(med.enterprise_profit_per_lb) * 10000.0 + 0.5) / 10000.0 AS enterprise_profit_per_lb_median,
    sign(med.interplant_logistics) * floor(abs(med.interplant_logistics) * 10000.0 + 0.5) / 10000.0 AS interplant_logistics_median,
    sign(med.interplant_logistics_pct_sales) * floor(abs(med.interplant_logistics_pct_sales) * 10000.0 + 0.5) / 10000.0 AS interplant_logistics_pct_sales_median,
    sign(med.interplant_logistics_per_lb) * floor(abs(med.interplant_logistics_per_lb) * 10000.0 + 0.5) / 10000.0 AS interplant_logistics_per_lb_median,
    sign(med.plant_ops) * floor(abs(med.plant_ops) * 10000.0 + 0.5) / 10000.0 AS plant_ops_median,
    sign(med.plant_ops_pct_sales) * floor(abs(med.plant_ops_pct_sales) * 10000.0 + 0.5) / 10000.0 AS plant_ops_pct_sales_median,
    sign(med.plant_ops_per_lb) * floor(abs(med.plant_ops_per_lb) * 10000.0 + 0.5) / 10000.0 AS plant_ops_per_lb_median,
    sign(med.net_revenue) * floor(abs(med.net_revenue) * 10000.0 + 0.5) / 10000.0 AS net_revenue_median,
    sign(med.net_revenue_per_lb) * floor(abs(med.net_revenue_per_lb) * 10000.0 + 0.5) / 10000.0 AS net_revenue_per_lb_median,
    tot.cost_to_serve_sum, tot.tier_2_sum, tot.tier_3_sum, tot.tier_2_3_sum, tot.enterprise_profit_sum, tot.interplant_logistics_sum, tot.plant_ops_sum, tot.net_revenue_sum, tot.order_qty_lbs, tot.order_frequency,
    (SELECT strftime(timezone('UTC', max(extract_timestamp)), '%Y-%m-%d %H:%M:%S') FROM sales_ledger) AS load_date
FROM tot LEFT JOIN med USING (l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, order_type, fiscal_year)
