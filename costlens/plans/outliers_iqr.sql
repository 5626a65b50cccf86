-- Values of each analysed metric inside their metric bounds (iqr).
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
src AS (SELECT invoice_id_line, CAST(cost_to_serve AS DOUBLE) AS cost_to_serve, CAST(cost_to_serve_pct_sales AS DOUBLE) AS cost_to_serve_pct_sales, CAST(cost_to_serve_per_lb AS DOUBLE) AS cost_to_serve_per_lb, CAST(tier_2 AS DOUBLE) AS tier_2, CAST(tier_2_pct_sales AS DOUBLE) AS tier_2_pct_sales, CAST(tier_2_per_lb AS DOUBLE) AS tier_2_per_lb, CAST(tier_3 AS DOUBLE) AS tier_3, CAST(tier_3_pct_sales AS DOUBLE) AS tier_3_pct_sales, CAST(tier_3_per_lb AS DOUBLE) AS tier_3_per_lb, CAST(tier_2_3 AS DOUBLE) AS tier_2_3, CAST(tier_2_3_pct_sales AS DOUBLE) AS tier_2_3_pct_sales, CAST(tier_2_3_per_lb AS DOUBLE) AS tier_2_3_per_lb, CAST(enterprise_profit AS DOUBLE) AS enterprise_profit, CAST(enterprise_profit_pct_sales AS DOUBLE) AS enterprise_profit_pct_sales, CAST(enterprise_profit_per_lb AS DOUBLE) AS enterprise_profit_per_lb, CAST(interplant_logistics AS DOUBLE) AS interplant_logistics, CAST(interplant_logistics_pct_sales AS DOUBLE) AS interplant_logistics_pct_sales, CAST(interplant_logistics_per_lb AS DOUBLE) AS interplant_logistics_per_lb, CAST(plant_ops AS DOUBLE) AS plant_ops, CAST(plant_ops_pct_sales AS DOUBLE) AS plant_ops_pct_sales, CAST(plant_ops_per_lb AS DOUBLE) AS plant_ops_per_lb, CAST(net_revenue AS DOUBLE) AS net_revenue, CAST(net_revenue_per_lb AS DOUBLE) AS net_revenue_per_lb FROM ml),
l AS (SELECT * FROM (UNPIVOT (SELECT * FROM src ) ON cost_to_serve, cost_to_serve_pct_sales, cost_to_serve_per_lb, tier_2, tier_2_pct_sales, tier_2_per_lb, tier_3, tier_3_pct_sales, tier_3_per_lb, tier_2_3, tier_2_3_pct_sales, tier_2_3_per_lb, enterprise_profit, enterprise_profit_pct_sales, enterprise_profit_per_lb, interplant_logistics, interplant_logistics_pct_sales, interplant_logistics_per_lb, plant_ops, plant_ops_pct_sales, plant_ops_per_lb, net_revenue, net_revenue_per_lb INTO NAME metric VALUE value)),
rk AS (SELECT metric, value, row_number() OVER (PARTITION BY metric ORDER BY value) AS rn,
              count(*) OVER (PARTITION BY metric) AS n FROM l),
q AS (SELECT metric, max(CASE WHEN rn = k1 THEN value END) AS q1, max(CASE WHEN rn = k3 THEN value END) AS q3
      FROM (SELECT *, (n + 3) // 4 AS k1, (3 * n + 3) // 4 AS k3 FROM rk) GROUP BY ALL),
b AS (SELECT metric, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.invoice_id_line, l.metric, l.value FROM l AS l JOIN b ON l.metric = b.metric WHERE l.value BETWEEN b.lo AND b.hi
