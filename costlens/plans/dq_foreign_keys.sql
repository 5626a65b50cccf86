-- Ledger price matrices with no parent row, with their row counts.
SELECT price_matrix_id, count(*) AS rows FROM distribution_ledger d
WHERE NOT EXISTS (SELECT 1 FROM price_class_matrix p WHERE p.EclipseMatrixId = d.price_matrix_id)
GROUP BY price_matrix_id
