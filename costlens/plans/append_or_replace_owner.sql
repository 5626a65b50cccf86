-- Other owners' selections, then the owner's new rows.
SELECT * FROM user_selections WHERE user_cred IS NULL OR user_cred <> 'svc-refresh'
UNION ALL
SELECT selection_id + 10000000000 AS selection_id, user_cred, l3_customer, product_type, metric, 0.0 AS threshold,
    saved_at, note
FROM user_selections WHERE user_cred = 'svc-refresh'
