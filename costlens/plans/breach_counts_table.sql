-- t_recency_frequency: days since and number of bad-benchmark breaches per grain and metric.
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
),
src AS (
    SELECT invoice_id_line, concat_ws(' | ', distribution_channel, product_type) AS cohort, order_type,
        CASE WHEN calendar_date IS NULL THEN NULL
             ELSE 'Q' || quarter(calendar_date) || '''' || strftime(calendar_date, '%y') END AS quarter,
        year(calendar_date) * 4 + quarter(calendar_date) - 1 AS qord,
        CAST(cost_to_serve AS DOUBLE) AS cost_to_serve, CAST(cost_to_serve_pct_sales AS DOUBLE) AS cost_to_serve_pct_sales, CAST(cost_to_serve_per_lb AS DOUBLE) AS cost_to_serve_per_lb, CAST(tier_2 AS DOUBLE) AS tier_2, CAST(tier_2_pct_sales AS DOUBLE) AS tier_2_pct_sales, CAST(tier_2_per_lb AS DOUBLE) AS tier_2_per_lb, CAST(tier_3 AS DOUBLE) AS tier_3, CAST(tier_3_pct_sales AS DOUBLE) AS tier_3_pct_sales, CAST(tier_3_per_lb AS DOUBLE) AS tier_3_per_lb, CAST(tier_2_3 AS DOUBLE) AS tier_2_3, CAST(tier_2_3_pct_sales AS DOUBLE) AS tier_2_3_pct_sales, CAST(tier_2_3_per_lb AS DOUBLE) AS tier_2_3_per_lb, CAST(enterprise_profit AS DOUBLE) AS enterprise_profit, CAST(enterprise_profit_pct_sales AS DOUBLE) AS enterprise_profit_pct_sales, CAST(enterprise_profit_per_lb AS DOUBLE) AS enterprise_profit_per_lb, CAST(interplant_logistics AS DOUBLE) AS interplant_logistics, CAST(interplant_logistics_pct_sales AS DOUBLE) AS interplant_logistics_pct_sales, CAST(interplant_logistics_per_lb AS DOUBLE) AS interplant_logistics_per_lb, CAST(plant_ops AS DOUBLE) AS plant_ops, CAST(plant_ops_pct_sales AS DOUBLE) AS plant_ops_pct_sales, CAST(plant_ops_per_lb AS DOUBLE) AS plant_ops_per_lb, CAST(net_revenue AS DOUBLE) AS net_revenue, CAST(net_revenue_per_lb AS DOUBLE) AS net_revenue_per_lb
    FROM hm
),
l AS (SELECT * FROM (UNPIVOT (SELECT * FROM src WHERE cohort <> '') ON cost_to_serve, cost_to_serve_pct_sales, cost_to_serve_per_lb, tier_2, tier_2_pct_sales, tier_2_per_lb, tier_3, tier_3_pct_sales, tier_3_per_lb, tier_2_3, tier_2_3_pct_sales, tier_2_3_per_lb, enterprise_profit, enterprise_profit_pct_sales, enterprise_profit_per_lb, interplant_logistics, interplant_logistics_pct_sales, interplant_logistics_per_lb, plant_ops, plant_ops_pct_sales, plant_ops_per_lb, net_revenue, net_revenue_per_lb INTO NAME metric VALUE value)),
rk AS (SELECT metric, cohort, value, row_number() OVER (PARTITION BY metric, cohort ORDER BY value) AS rn,
              count(*) OVER (PARTITION BY metric, cohort) AS n FROM l),
q AS (SELECT metric, cohort, max(CASE WHEN rn = (n + 3) // 4 THEN value END) AS q1,
             max(CASE WHEN rn = (3 * n + 3) // 4 THEN value END) AS q3 FROM rk GROUP BY ALL),
tr AS (
    SELECT l.* FROM l JOIN q ON l.metric = q.metric AND l.cohort = q.cohort
    WHERE l.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
),
qs AS (SELECT DISTINCT metric, quarter, qord FROM tr WHERE quarter IS NOT NULL),
qr AS (SELECT metric, quarter, dense_rank() OVER (PARTITION BY metric ORDER BY qord DESC) AS r,
              least(8, count(*) OVER (PARTITION BY metric)) AS nq FROM qs),
wt AS (SELECT metric, quarter, CASE WHEN r <= nq THEN nq - r + 1 ELSE 1 END AS weight FROM qr),
wv AS (
    SELECT tr.*, coalesce(wt.weight, 1) AS weight FROM tr
    LEFT JOIN wt ON tr.metric = wt.metric AND tr.quarter IS NOT DISTINCT FROM wt.quarter
),
ag AS (SELECT metric, order_type, value, sum(weight) AS w FROM wv GROUP BY ALL),
cg AS (SELECT metric, order_type, value, sum(w) OVER (PARTITION BY metric, order_type ORDER BY value ROWS UNBOUNDED PRECEDING) AS c,
              sum(w) OVER (PARTITION BY metric, order_type) AS t FROM ag),
ps AS (SELECT unnest(range(1, 20)) AS i),
og AS (SELECT cg.metric, cg.order_type, ps.i, min(cg.value) AS value FROM cg CROSS JOIN ps
       WHERE cg.c * 20 >= ps.i * cg.t GROUP BY ALL),
ac AS (SELECT metric, cohort, order_type, value, sum(weight) AS w FROM wv GROUP BY ALL),
cc AS (SELECT metric, cohort, order_type, value,
              sum(w) OVER (PARTITION BY metric, cohort, order_type ORDER BY value ROWS UNBOUNDED PRECEDING) AS c,
              sum(w) OVER (PARTITION BY metric, cohort, order_type) AS t FROM ac),
tg AS (SELECT cc.metric, cc.cohort, cc.order_type, ps.i, min(cc.value) AS value FROM cc CROSS JOIN ps
       WHERE cc.c * 20 >= ps.i * cc.t GROUP BY ALL),
targets AS (
    SELECT metric, cohort, order_type, 'bad' AS side, value AS target FROM tg
    WHERE i = CASE WHEN order_type = 'Cheese' THEN 1 ELSE 2 END
    UNION ALL
    SELECT metric, cohort, order_type, 'good' AS side, value AS target FROM tg
    WHERE i = CASE WHEN order_type = 'Cheese' THEN 19 ELSE 18 END
),
near AS (
    SELECT t.metric, t.cohort, t.order_type, t.side,
           arg_min(og.value, [abs(og.value - t.target), og.i]) AS value
    FROM targets t JOIN og ON t.metric = og.metric AND t.order_type IS NOT DISTINCT FROM og.order_type
    GROUP BY ALL
),
bench AS (
    SELECT metric, cohort, order_type,
        max(CASE WHEN side = 'bad' THEN sign(value) * floor(abs(value) * 10000.0 + 0.5) / 10000.0 END) AS bad_benchmark,
        max(CASE WHEN side = 'good' THEN sign(value) * floor(abs(value) * 10000.0 + 0.5) / 10000.0 END) AS good_benchmark
    FROM near GROUP BY ALL
),
bt AS (
    SELECT cohort, order_type,
        CASE WHEN suffix(metric, '_pct_sales') THEN '% Sales' WHEN suffix(metric, '_per_lb') THEN '$/lb' ELSE 'Actual $' END AS cost_format,
        CASE WHEN suffix(metric, '_pct_sales') THEN left(metric, length(metric) - 10)
             WHEN suffix(metric, '_per_lb') THEN left(metric, length(metric) - 7) ELSE metric END AS cost_metric,
        metric, bad_benchmark, good_benchmark
    FROM bench
),
bx AS (SELECT * FROM ml),
bcnt AS (
    SELECT l3_customer, product_type, distribution_channel, count(*) AS c FROM bx GROUP BY ALL
),
bdom AS (
    SELECT l3_customer, product_type, distribution_channel AS dominant FROM bcnt
    QUALIFY row_number() OVER (PARTITION BY l3_customer, product_type
                               ORDER BY c DESC, distribution_channel ASC NULLS FIRST) = 1
),
bh AS (
    SELECT bx.* REPLACE (bdom.dominant AS distribution_channel)
    FROM bx LEFT JOIN bdom
      ON bx.l3_customer IS NOT DISTINCT FROM bdom.l3_customer AND bx.product_type IS NOT DISTINCT FROM bdom.product_type
),
wb AS (SELECT cohort, order_type, max(CASE WHEN metric = 'cost_to_serve' THEN bad_benchmark END) AS cost_to_serve_b, max(CASE WHEN metric = 'cost_to_serve_pct_sales' THEN bad_benchmark END) AS cost_to_serve_pct_sales_b, max(CASE WHEN metric = 'cost_to_serve_per_lb' THEN bad_benchmark END) AS cost_to_serve_per_lb_b, max(CASE WHEN metric = 'tier_2' THEN bad_benchmark END) AS tier_2_b, max(CASE WHEN metric = 'tier_2_pct_sales' THEN bad_benchmark END) AS tier_2_pct_sales_b, max(CASE WHEN metric = 'tier_2_per_lb' THEN bad_benchmark END) AS tier_2_per_lb_b, max(CASE WHEN metric = 'tier_3' THEN bad_benchmark END) AS tier_3_b, max(CASE WHEN metric = 'tier_3_pct_sales' THEN bad_benchmark END) AS tier_3_pct_sales_b, max(CASE WHEN metric = 'tier_3_per_lb' THEN bad_benchmark END) AS tier_3_per_lb_b, max(CASE WHEN metric = 'tier_2_3' THEN bad_benchmark END) AS tier_2_3_b, max(CASE WHEN metric = 'tier_2_3_pct_sales' THEN bad_benchmark END) AS tier_2_3_pct_sales_b, max(CASE WHEN metric = 'tier_2_3_per_lb' THEN bad_benchmark END) AS tier_2_3_per_lb_b, max(CASE WHEN metric = 'enterprise_profit' THEN bad_benchmark END) AS enterprise_profit_b, max(CASE WHEN metric = 'enterprise_profit_pct_sales' THEN bad_benchmark END) AS enterprise_profit_pct_sales_b, max(CASE WHEN metric = 'enterprise_profit_per_lb' THEN bad_benchmark END) AS enterprise_profit_per_lb_b, max(CASE WHEN metric = 'interplant_logistics' THEN bad_benchmark END) AS interplant_logistics_b, max(CASE WHEN metric = 'interplant_logistics_pct_sales' THEN bad_benchmark END) AS interplant_logistics_pct_sales_b, max(CASE WHEN metric = 'interplant_logistics_per_lb' THEN bad_benchmark END) AS interplant_logistics_per_lb_b, max(CASE WHEN metric = 'plant_ops' THEN bad_benchmark END) AS plant_ops_b, max(CASE WHEN metric = 'plant_ops_pct_sales' THEN bad_benchmark END) AS plant_ops_pct_sales_b, max(CASE WHEN metric = 'plant_ops_per_lb' THEN bad_benchmark END) AS plant_ops_per_lb_b, max(CASE WHEN metric = 'net_revenue' THEN bad_benchmark END) AS net_revenue_b, max(CASE WHEN metric = 'net_revenue_per_lb' THEN bad_benchmark END) AS net_revenue_per_lb_b FROM bt GROUP BY ALL),
att AS (
    SELECT bh.*, wb.* EXCLUDE (cohort, order_type)
    FROM (SELECT *, concat_ws(' | ', distribution_channel, product_type) AS cohort FROM bh) AS bh
    LEFT JOIN wb ON bh.cohort IS NOT DISTINCT FROM wb.cohort AND bh.order_type IS NOT DISTINCT FROM wb.order_type
),
dec AS (SELECT * REPLACE (CASE WHEN CAST(kosher_indicator AS VARCHAR) = '1' THEN 'Kosher' WHEN CAST(kosher_indicator AS VARCHAR) = '0' THEN 'Non - Kosher' ELSE 'Other' END AS kosher_indicator, CASE WHEN CAST(organic_indicator AS VARCHAR) = '1' THEN 'Organic' WHEN CAST(organic_indicator AS VARCHAR) = '0' THEN 'Non - Organic' ELSE 'Other' END AS organic_indicator, CASE WHEN CAST(gmo_indicator AS VARCHAR) = '1' THEN 'Non - GMO' WHEN CAST(gmo_indicator AS VARCHAR) = '0' THEN 'GMO' ELSE 'Other' END AS gmo_indicator, CASE WHEN CAST(lactose_indicator AS VARCHAR) = '1' THEN 'Lactose - Free' WHEN CAST(lactose_indicator AS VARCHAR) = '0' THEN 'Contains Lactose' ELSE 'Other' END AS lactose_indicator) FROM att),
g AS (SELECT l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, max(CASE WHEN CAST(cost_to_serve AS DOUBLE) < cost_to_serve_b THEN calendar_date END) AS last_cost_to_serve, count(CASE WHEN CAST(cost_to_serve AS DOUBLE) < cost_to_serve_b THEN calendar_date END) AS cost_to_serve_frequency, max(CASE WHEN CAST(cost_to_serve_pct_sales AS DOUBLE) < cost_to_serve_pct_sales_b THEN calendar_date END) AS last_cost_to_serve_pct_sales, count(CASE WHEN CAST(cost_to_serve_pct_sales AS DOUBLE) < cost_to_serve_pct_sales_b THEN calendar_date END) AS cost_to_serve_pct_sales_frequency, max(CASE WHEN CAST(cost_to_serve_per_lb AS DOUBLE) < cost_to_serve_per_lb_b THEN calendar_date END) AS last_cost_to_serve_per_lb, count(CASE WHEN CAST(cost_to_serve_per_lb AS DOUBLE) < cost_to_serve_per_lb_b THEN calendar_date END) AS cost_to_serve_per_lb_frequency, max(CASE WHEN CAST(tier_2 AS DOUBLE) < tier_2_b THEN calendar_date END) AS last_tier_2, count(CASE WHEN CAST(tier_2 AS DOUBLE) < tier_2_b THEN calendar_date END) AS tier_2_frequency, max(CASE WHEN CAST(tier_2_pct_sales AS DOUBLE) < tier_2_pct_sales_b THEN calendar_date END) AS last_tier_2_pct_sales, count(CASE WHEN CAST(tier_2_pct_sales AS DOUBLE) < tier_2_pct_sales_b THEN calendar_date END) AS tier_2_pct_sales_frequency, max(CASE WHEN CAST(tier_2_per_lb AS DOUBLE) < tier_2_per_lb_b THEN calendar_date END) AS last_tier_2_per_lb, count(CASE WHEN CAST(tier_2_per_lb AS DOUBLE) < tier_2_per_lb_b THEN calendar_date END) AS tier_2_per_lb_frequency, max(CASE WHEN CAST(tier_3 AS DOUBLE) < tier_3_b THEN calendar_date END) AS last_tier_3, count(CASE WHEN CAST(tier_3 AS DOUBLE) < tier_3_b THEN calendar_date END) AS tier_3_frequency, max(CASE WHEN CAST(tier_3_pct_sales AS DOUBLE) < tier_3_pct_sales_b THEN calendar_date END) AS last_tier_3_pct_sales, count(CASE WHEN CAST(tier_3_pct_sales AS DOUBLE) < tier_3_pct_sales_b THEN calendar_date END) AS tier_3_pct_sales_frequency, max(CASE WHEN CAST(tier_3_per_lb AS DOUBLE) < tier_3_per_lb_b THEN calendar_date END) AS last_tier_3_per_lb, count(CASE WHEN CAST(tier_3_per_lb AS DOUBLE) < tier_3_per_lb_b THEN calendar_date END) AS tier_3_per_lb_frequency, max(CASE WHEN CAST(tier_2_3 AS DOUBLE) < tier_2_3_b THEN calendar_date END) AS last_tier_2_3, count(CASE WHEN CAST(tier_2_3 AS DOUBLE) < tier_2_3_b THEN calendar_date END) AS tier_2_3_frequency, max(CASE WHEN CAST(tier_2_3_pct_sales AS DOUBLE) < tier_2_3_pct_sales_b THEN calendar_date END) AS last_tier_2_3_pct_sales, count(CASE WHEN CAST(tier_2_3_pct_sales AS DOUBLE) < tier_2_3_pct_sales_b THEN calendar_date END) AS tier_2_3_pct_sales_frequency, max(CASE WHEN CAST(tier_2_3_per_lb AS DOUBLE) < tier_2_3_per_lb_b THEN calendar_date END) AS last_tier_2_3_per_lb, count(CASE WHEN CAST(tier_2_3_per_lb AS DOUBLE) < tier_2_3_per_lb_b THEN calendar_date END) AS tier_2_3_per_lb_frequency, max(CASE WHEN CAST(enterprise_profit AS DOUBLE) < enterprise_profit_b THEN calendar_date END) AS last_enterprise_profit, count(CASE WHEN CAST(enterprise_profit AS DOUBLE) < enterprise_profit_b THEN calendar_date END) AS enterprise_profit_frequency, max(CASE WHEN CAST(enterprise_profit_pct_sales AS DOUBLE) < enterprise_profit_pct_sales_b THEN calendar_date END) AS last_enterprise_profit_pct_sales, count(CASE WHEN CAST(enterprise_profit_pct_sales AS DOUBLE) < enterprise_profit_pct_sales_b THEN calendar_date END) AS enterprise_profit_pct_sales_frequency, max(CASE WHEN CAST(enterprise_profit_per_lb AS DOUBLE) < enterprise_profit_per_lb_b THEN calendar_date END) AS last_enterprise_profit_per_lb, count(CASE WHEN CAST(enterprise_profit_per_lb AS DOUBLE) < enterprise_profit_per_lb_b THEN calendar_date END) AS enterprise_profit_per_lb_frequency, max(CASE WHEN CAST(interplant_logistics AS DOUBLE) < interplant_logistics_b THEN calendar_date END) AS last_interplant_logistics, count(CASE WHEN CAST(interplant_logistics AS DOUBLE) < interplant_logistics_b THEN calendar_date END) AS interplant_logistics_frequency, max(CASE WHEN CAST(interplant_logistics_pct_sales AS DOUBLE) < interplant_logistics_pct_sales_b THEN calendar_date END) AS last_interplant_logistics_pct_sales, count(CASE WHEN CAST(interplant_logistics_pct_sales AS DOUBLE) < interplant_logistics_pct_sales_b THEN calendar_date END) AS interplant_logistics_pct_sales_frequency, max(CASE WHEN CAST(interplant_logistics_per_lb AS DOUBLE) < interplant_logistics_per_lb_b THEN calendar_date END) AS last_interplant_logistics_per_lb, count(CASE WHEN CAST(interplant_logistics_per_lb AS DOUBLE) < interplant_logistics_per_lb_b THEN calendar_date END) AS interplant_logistics_per_lb_frequency, max(CASE WHEN CAST(plant_ops AS DOUBLE) < plant_ops_b THEN calendar_date END) AS last_plant_ops, count(CASE WHEN CAST(plant_ops AS DOUBLE) < plant_ops_b THEN calendar_date END) AS plant_ops_frequency, max(CASE WHEN CAST(plant_ops_pct_sales AS DOUBLE) < plant_ops_pct_sales_b THEN calendar_date END) AS last_plant_ops_pct_sales, count(CASE WHEN CAST(plant_ops_pct_sales AS DOUBLE) < plant_ops_pct_sales_b THEN calendar_date END) AS plant_ops_pct_sales_frequency, max(CASE WHEN CAST(plant_ops_per_lb AS DOUBLE) < plant_ops_per_lb_b THEN calendar_date END) AS last_plant_ops_per_lb, count(CASE WHEN CAST(plant_ops_per_lb AS DOUBLE) < plant_ops_per_lb_b THEN calendar_date END) AS plant_ops_per_lb_frequency, max(CASE WHEN CAST(net_revenue AS DOUBLE) < net_revenue_b THEN calendar_date END) AS last_net_revenue, count(CASE WHEN CAST(net_revenue AS DOUBLE) < net_revenue_b THEN calendar_date END) AS net_revenue_frequency, max(CASE WHEN CAST(net_revenue_per_lb AS DOUBLE) < net_revenue_per_lb_b THEN calendar_date END) AS last_net_revenue_per_lb, count(CASE WHEN CAST(net_revenue_per_lb AS DOUBLE) < net_revenue_per_lb_b THEN calendar_date END) AS net_revenue_per_lb_frequency FROM dec GROUP BY ALL)
SELECT l3_customer, product_distance, production_plant, fulfillment_warehouse, product_type, kosher_indicator, organic_indicator, gmo_indicator, lactose_indicator, brand, packaging, CAST(coalesce(date_diff('day', last_cost_to_serve, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS cost_to_serve_recency, cost_to_serve_frequency, CAST(coalesce(date_diff('day', last_cost_to_serve_pct_sales, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS cost_to_serve_pct_sales_recency, cost_to_serve_pct_sales_frequency, CAST(coalesce(date_diff('day', last_cost_to_serve_per_lb, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS cost_to_serve_per_lb_recency, cost_to_serve_per_lb_frequency, CAST(coalesce(date_diff('day', last_tier_2, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS tier_2_recency, tier_2_frequency, CAST(coalesce(date_diff('day', last_tier_2_pct_sales, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS tier_2_pct_sales_recency, tier_2_pct_sales_frequency, CAST(coalesce(date_diff('day', last_tier_2_per_lb, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS tier_2_per_lb_recency, tier_2_per_lb_frequency, CAST(coalesce(date_diff('day', last_tier_3, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS tier_3_recency, tier_3_frequency, CAST(coalesce(date_diff('day', last_tier_3_pct_sales, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS tier_3_pct_sales_recency, tier_3_pct_sales_frequency, CAST(coalesce(date_diff('day', last_tier_3_per_lb, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS tier_3_per_lb_recency, tier_3_per_lb_frequency, CAST(coalesce(date_diff('day', last_tier_2_3, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS tier_2_3_recency, tier_2_3_frequency, CAST(coalesce(date_diff('day', last_tier_2_3_pct_sales, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS tier_2_3_pct_sales_recency, tier_2_3_pct_sales_frequency, CAST(coalesce(date_diff('day', last_tier_2_3_per_lb, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS tier_2_3_per_lb_recency, tier_2_3_per_lb_frequency, CAST(coalesce(date_diff('day', last_enterprise_profit, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS enterprise_profit_recency, enterprise_profit_frequency, CAST(coalesce(date_diff('day', last_enterprise_profit_pct_sales, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS enterprise_profit_pct_sales_recency, enterprise_profit_pct_sales_frequency, CAST(coalesce(date_diff('day', last_enterprise_profit_per_lb, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS enterprise_profit_per_lb_recency, enterprise_profit_per_lb_frequency, CAST(coalesce(date_diff('day', last_interplant_logistics, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS interplant_logistics_recency, interplant_logistics_frequency, CAST(coalesce(date_diff('day', last_interplant_logistics_pct_sales, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS interplant_logistics_pct_sales_recency, interplant_logistics_pct_sales_frequency, CAST(coalesce(date_diff('day', last_interplant_logistics_per_lb, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS interplant_logistics_per_lb_recency, interplant_logistics_per_lb_frequency, CAST(coalesce(date_diff('day', last_plant_ops, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS plant_ops_recency, plant_ops_frequency, CAST(coalesce(date_diff('day', last_plant_ops_pct_sales, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS plant_ops_pct_sales_recency, plant_ops_pct_sales_frequency, CAST(coalesce(date_diff('day', last_plant_ops_per_lb, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS plant_ops_per_lb_recency, plant_ops_per_lb_frequency, CAST(coalesce(date_diff('day', last_net_revenue, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS net_revenue_recency, net_revenue_frequency, CAST(coalesce(date_diff('day', last_net_revenue_per_lb, (SELECT max(calendar_date) FROM bh)), 0) AS INTEGER) AS net_revenue_per_lb_recency, net_revenue_per_lb_frequency, (SELECT strftime(timezone('UTC', max(extract_timestamp)), '%Y-%m-%d %H:%M:%S') FROM sales_ledger) AS load_date FROM g
