-- Share of returned quantity by reason per customer, commodity and product type.
WITH dl AS (SELECT DISTINCT * FROM distribution_ledger),
s AS (SELECT bill_to_customer_id, commodity_code, product_type, least(coalesce(sum(CASE WHEN coalesce(return_code_broad, 'UNKNOWN') = 'Damaged' THEN (CASE WHEN is_return = 1 THEN ship_qty ELSE 0 END) END), 0), 0) AS s0, least(coalesce(sum(CASE WHEN coalesce(return_code_broad, 'UNKNOWN') = 'Wrong Item' THEN (CASE WHEN is_return = 1 THEN ship_qty ELSE 0 END) END), 0), 0) AS s1, least(coalesce(sum(CASE WHEN coalesce(return_code_broad, 'UNKNOWN') = 'Late/Cancelled' THEN (CASE WHEN is_return = 1 THEN ship_qty ELSE 0 END) END), 0), 0) AS s2, least(coalesce(sum(CASE WHEN coalesce(return_code_broad, 'UNKNOWN') = 'Customer Error' THEN (CASE WHEN is_return = 1 THEN ship_qty ELSE 0 END) END), 0), 0) AS s3, least(coalesce(sum(CASE WHEN coalesce(return_code_broad, 'UNKNOWN') = 'Overstock' THEN (CASE WHEN is_return = 1 THEN ship_qty ELSE 0 END) END), 0), 0) AS s4, least(coalesce(sum(CASE WHEN coalesce(return_code_broad, 'UNKNOWN') = 'UNKNOWN' THEN (CASE WHEN is_return = 1 THEN ship_qty ELSE 0 END) END), 0), 0) AS s5 FROM dl GROUP BY ALL),
t AS (SELECT *, CAST(s0 + s1 + s2 + s3 + s4 + s5 AS DOUBLE) AS t FROM s)
SELECT bill_to_customer_id, commodity_code, product_type, CASE WHEN t <> 0 THEN CAST(s0 AS DOUBLE) / t END AS damaged_pct, CASE WHEN t <> 0 THEN CAST(s1 AS DOUBLE) / t END AS wrong_item_pct, CASE WHEN t <> 0 THEN CAST(s2 AS DOUBLE) / t END AS late_cancelled_pct, CASE WHEN t <> 0 THEN CAST(s3 AS DOUBLE) / t END AS customer_error_pct, CASE WHEN t <> 0 THEN CAST(s4 AS DOUBLE) / t END AS overstock_pct, CASE WHEN t <> 0 THEN CAST(s5 AS DOUBLE) / t END AS unknown_pct FROM t
