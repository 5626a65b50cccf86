-- Raw rows per ingestion outcome.
SELECT CASE
        WHEN l3_customer_name IS NULL THEN 'missing_customer'
        WHEN ibp_group_2_text IS NULL OR ibp_group_2_text = 'NULL' THEN 'missing_product_type'
        WHEN net_revenue IS NULL THEN 'missing_revenue'
        ELSE 'accepted' END AS outcome,
    count(*) AS rows
FROM sales_ledger GROUP BY ALL
