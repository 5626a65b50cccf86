-- Distinct orders, products and return orders per key.
WITH dl AS (SELECT DISTINCT * FROM distribution_ledger)
SELECT bill_to_customer_id, count(DISTINCT ledger_id) AS order_count, count(DISTINCT product_id) AS sku_count, count(DISTINCT commodity_code) AS commodity_count, CASE WHEN count(CASE WHEN is_return = 1 THEN 1 END) > 0 THEN count(DISTINCT CASE WHEN is_return = 1 THEN ledger_id END) END AS return_order_count FROM dl GROUP BY ALL
