-- Months worsening and improving, worst and best month per grain and base cost measure.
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
src AS (SELECT l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(cost_to_serve AS DOUBLE) AS cost_to_serve, CAST(tier_2 AS DOUBLE) AS tier_2, CAST(tier_3 AS DOUBLE) AS tier_3, CAST(tier_2_3 AS DOUBLE) AS tier_2_3, CAST(enterprise_profit AS DOUBLE) AS enterprise_profit, CAST(interplant_logistics AS DOUBLE) AS interplant_logistics, CAST(plant_ops AS DOUBLE) AS plant_ops, CAST(net_revenue AS DOUBLE) AS net_revenue FROM ml),
l AS (SELECT * FROM (UNPIVOT src ON cost_to_serve, tier_2, tier_3, tier_2_3, enterprise_profit, interplant_logistics, plant_ops, net_revenue INTO NAME metric VALUE value)),
mo AS (SELECT l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, metric, month, sum(value) AS total FROM l GROUP BY ALL),
pv AS (SELECT *, lag(total) OVER (PARTITION BY l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, metric ORDER BY month) AS prev FROM mo),
pm AS (
    SELECT l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, metric,
        count(CASE WHEN abs(total) > abs(prev) THEN 1 END) AS worsening,
        count(CASE WHEN abs(total) < abs(prev) THEN 1 END) AS improving,
        arg_min(month, [total, epoch(month)]) FILTER (WHERE total IS NOT NULL) AS worst_m,
        min(total) AS worst_t,
        arg_max(month, [total, -epoch(month)]) FILTER (WHERE total IS NOT NULL) AS best_m,
        max(total) AS best_t
    FROM pv GROUP BY ALL
)
SELECT l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, coalesce(max(CASE WHEN metric = 'cost_to_serve' THEN worsening END), 0) AS months_worsening_perf_cost_to_serve, max(CASE WHEN metric = 'cost_to_serve' THEN strftime(worst_m, '%b ''%y') END) AS worst_month_cost_to_serve, max(CASE WHEN metric = 'cost_to_serve' THEN worst_t END) AS worst_month_cost_to_serve_value, coalesce(max(CASE WHEN metric = 'cost_to_serve' THEN improving END), 0) AS months_improving_perf_cost_to_serve, max(CASE WHEN metric = 'cost_to_serve' THEN strftime(best_m, '%b ''%y') END) AS best_month_cost_to_serve, max(CASE WHEN metric = 'cost_to_serve' THEN best_t END) AS best_month_cost_to_serve_value, coalesce(max(CASE WHEN metric = 'tier_2' THEN worsening END), 0) AS months_worsening_perf_tier_2, max(CASE WHEN metric = 'tier_2' THEN strftime(worst_m, '%b ''%y') END) AS worst_month_tier_2, max(CASE WHEN metric = 'tier_2' THEN worst_t END) AS worst_month_tier_2_value, coalesce(max(CASE WHEN metric = 'tier_2' THEN improving END), 0) AS months_improving_perf_tier_2, max(CASE WHEN metric = 'tier_2' THEN strftime(best_m, '%b ''%y') END) AS best_month_tier_2, max(CASE WHEN metric = 'tier_2' THEN best_t END) AS best_month_tier_2_value, coalesce(max(CASE WHEN metric = 'tier_3' THEN worsening END), 0) AS months_worsening_perf_tier_3, max(CASE WHEN metric = 'tier_3' THEN strftime(worst_m, '%b ''%y') END) AS worst_month_tier_3, max(CASE WHEN metric = 'tier_3' THEN worst_t END) AS worst_month_tier_3_value, coalesce(max(CASE WHEN metric = 'tier_3' THEN improving END), 0) AS months_improving_perf_tier_3, max(CASE WHEN metric = 'tier_3' THEN strftime(best_m, '%b ''%y') END) AS best_month_tier_3, max(CASE WHEN metric = 'tier_3' THEN best_t END) AS best_month_tier_3_value, coalesce(max(CASE WHEN metric = 'tier_2_3' THEN worsening END), 0) AS months_worsening_perf_tier_2_3, max(CASE WHEN metric = 'tier_2_3' THEN strftime(worst_m, '%b ''%y') END) AS worst_month_tier_2_3, max(CASE WHEN metric = 'tier_2_3' THEN worst_t END) AS worst_month_tier_2_3_value, coalesce(max(CASE WHEN metric = 'tier_2_3' THEN improving END), 0) AS months_improving_perf_tier_2_3, max(CASE WHEN metric = 'tier_2_3' THEN strftime(best_m, '%b ''%y') END) AS best_month_tier_2_3, max(CASE WHEN metric = 'tier_2_3' THEN best_t END) AS best_month_tier_2_3_value, coalesce(max(CASE WHEN metric = 'enterprise_profit' THEN worsening END), 0) AS months_worsening_perf_enterprise_profit, max(CASE WHEN metric = 'enterprise_profit' THEN strftime(worst_m, '%b ''%y') END) AS worst_month_enterprise_profit, max(CASE WHEN metric = 'enterprise_profit' THEN worst_t END) AS worst_month_enterprise_profit_value, coalesce(max(CASE WHEN metric = 'enterprise_profit' THEN improving END), 0) AS months_improving_perf_enterprise_profit, max(CASE WHEN metric = 'enterprise_profit' THEN strftime(best_m, '%b ''%y') END) AS best_month_enterprise_profit, max(CASE WHEN metric = 'enterprise_profit' THEN best_t END) AS best_month_enterprise_profit_value, coalesce(max(CASE WHEN metric = 'interplant_logistics' THEN worsening END), 0) AS months_worsening_perf_interplant_logistics, max(CASE WHEN metric = 'interplant_logistics' THEN strftime(worst_m, '%b ''%y') END) AS worst_month_interplant_logistics, max(CASE WHEN metric = 'interplant_logistics' THEN worst_t END) AS worst_month_interplant_logistics_value, coalesce(max(CASE WHEN metric = 'interplant_logistics' THEN improving END), 0) AS months_improving_perf_interplant_logistics, max(CASE WHEN metric = 'interplant_logistics' THEN strftime(best_m, '%b ''%y') END) AS best_month_interplant_logistics, max(CASE WHEN metric = 'interplant_logistics' THEN best_t END) AS best_month_interplant_logistics_value, coalesce(max(CASE WHEN metric = 'plant_ops' THEN worsening END), 0) AS months_worsening_perf_plant_ops, max(CASE WHEN metric = 'plant_ops' THEN strftime(worst_m, '%b ''%y') END) AS worst_month_plant_ops, max(CASE WHEN metric = 'plant_ops' THEN worst_t END) AS worst_month_plant_ops_value, coalesce(max(CASE WHEN metric = 'plant_ops' THEN improving END), 0) AS months_improving_perf_plant_ops, max(CASE WHEN metric = 'plant_ops' THEN strftime(best_m, '%b ''%y') END) AS best_month_plant_ops, max(CASE WHEN metric = 'plant_ops' THEN best_t END) AS best_month_plant_ops_value, coalesce(max(CASE WHEN metric = 'net_revenue' THEN worsening END), 0) AS months_worsening_perf_net_revenue, max(CASE WHEN metric = 'net_revenue' THEN strftime(worst_m, '%b ''%y') END) AS worst_month_net_revenue, max(CASE WHEN metric = 'net_revenue' THEN worst_t END) AS worst_month_net_revenue_value, coalesce(max(CASE WHEN metric = 'net_revenue' THEN improving END), 0) AS months_improving_perf_net_revenue, max(CASE WHEN metric = 'net_revenue' THEN strftime(best_m, '%b ''%y') END) AS best_month_net_revenue, max(CASE WHEN metric = 'net_revenue' THEN best_t END) AS best_month_net_revenue_value FROM pm GROUP BY ALL
