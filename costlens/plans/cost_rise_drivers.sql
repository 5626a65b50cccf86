-- Slices of the last two years' lines in which cost to serve per pound rose more than in every wider slice, from a full cube.
WITH cur AS (
    SELECT * FROM sales_ledger
    QUALIFY row_number() OVER (PARTITION BY invoice_id_line ORDER BY extract_timestamp DESC) = 1
),
latest AS (SELECT max(invoice_date) AS d FROM cur),
win AS (
    SELECT l3_customer_name AS l3_customer, primary_production_plant_name AS production_plant,
           fulfillment_facility_name AS fulfillment_warehouse, ibp_group_2_text AS product_type,
           distribution_channel_text AS distribution_channel, product_brand_type_text AS brand, asset_type AS packaging,
           invoice_date > CAST(d - INTERVAL 12 MONTH AS DATE) AS later,
           coalesce(cost_to_serve, 0) AS c, coalesce(order_quantity_pounds, 0) AS q
    FROM cur, latest
    WHERE invoice_date > CAST(d - INTERVAL 24 MONTH AS DATE) AND ibp_group_2_text <> 'Production/WIP'
),
cube_sums AS (
    SELECT GROUPING(l3_customer, production_plant, fulfillment_warehouse, product_type, distribution_channel, brand, packaging) AS free,
           l3_customer, production_plant, fulfillment_warehouse, product_type, distribution_channel, brand, packaging,
           count(*) AS lines,
           coalesce(sum(c) FILTER (NOT later), 0) AS c0, coalesce(sum(c) FILTER (later), 0) AS c1,
           coalesce(sum(q) FILTER (NOT later), 0) AS q0, coalesce(sum(q) FILTER (later), 0) AS q1
    FROM win
    GROUP BY CUBE (l3_customer, production_plant, fulfillment_warehouse, product_type, distribution_channel, brand, packaging)
    HAVING count(*) * 100 >= (SELECT count(*) FROM win)
),
rates AS (
    SELECT *, CASE WHEN q0 > 0 THEN CAST(round(CAST(c0 AS DOUBLE) / CAST(q0 AS DOUBLE) * 10000) AS BIGINT) END AS r0,
           CASE WHEN q1 > 0 THEN CAST(round(CAST(c1 AS DOUBLE) / CAST(q1 AS DOUBLE) * 10000) AS BIGINT) END AS r1
    FROM cube_sums
),
slices AS (SELECT *, coalesce(r0 - r1, 0) AS up FROM rates)
SELECT concat_ws(', ', CASE WHEN free & 64 = 0 THEN 'l3_customer' END, CASE WHEN free & 32 = 0 THEN 'production_plant' END,
                 CASE WHEN free & 16 = 0 THEN 'fulfillment_warehouse' END, CASE WHEN free & 8 = 0 THEN 'product_type' END,
                 CASE WHEN free & 4 = 0 THEN 'distribution_channel' END, CASE WHEN free & 2 = 0 THEN 'brand' END,
                 CASE WHEN free & 1 = 0 THEN 'packaging' END) AS dimensions,
       l3_customer, production_plant, fulfillment_warehouse, product_type, distribution_channel, brand, packaging,
       lines, r0 / 10000 AS rate_0, r1 / 10000 AS rate_1, up / 10000 AS rise, up / 10000 * CAST(q1 AS DOUBLE) AS extra_cost
FROM slices s
WHERE up > 0 AND free < 127 AND NOT EXISTS (
    SELECT 1 FROM slices w
    WHERE bit_count(w.free) = bit_count(s.free) + 1 AND w.free & s.free = s.free AND w.up >= s.up
      AND (w.free & 64 > 0 OR w.l3_customer IS NOT DISTINCT FROM s.l3_customer)
      AND (w.free & 32 > 0 OR w.production_plant IS NOT DISTINCT FROM s.production_plant)
      AND (w.free & 16 > 0 OR w.fulfillment_warehouse IS NOT DISTINCT FROM s.fulfillment_warehouse)
      AND (w.free & 8 > 0 OR w.product_type IS NOT DISTINCT FROM s.product_type)
      AND (w.free & 4 > 0 OR w.distribution_channel IS NOT DISTINCT FROM s.distribution_channel)
      AND (w.free & 2 > 0 OR w.brand IS NOT DISTINCT FROM s.brand)
      AND (w.free & 1 > 0 OR w.packaging IS NOT DISTINCT FROM s.packaging))
