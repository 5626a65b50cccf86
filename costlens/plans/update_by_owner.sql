-- Saved selections with review_state set on one owner's rows.
SELECT *, CASE WHEN user_cred = 'svc-refresh' THEN 'archived' END AS review_state FROM user_selections
