-- Price overrides per price matrix version in force on the day of the order.
WITH lines AS (
    SELECT DISTINCT ON (invoice_id_line) *, coalesce(order_date, invoice_date) AS day FROM distribution_ledger
),
versions AS (SELECT DISTINCT EclipseMatrixId, EffectiveDate, PriceFormulaCleaned FROM price_class_matrix),
priced AS (
    SELECT l.*, (SELECT max(EffectiveDate) FROM versions v
                 WHERE v.EclipseMatrixId = l.price_matrix_id AND v.EffectiveDate <= l.day) AS effective_date
    FROM lines l
)
SELECT p.price_matrix_id, p.effective_date, v.PriceFormulaCleaned AS price_formula, count(*) AS lines,
    count(*) FILTER (WHERE is_price_override = 1) AS override_lines,
    CAST(sum(price_override_cost) FILTER (WHERE is_price_override = 1) AS DECIMAL(38,2)) AS override_cost,
    CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
FROM priced p LEFT JOIN versions v ON v.EclipseMatrixId = p.price_matrix_id AND v.EffectiveDate = p.effective_date
GROUP BY ALL
