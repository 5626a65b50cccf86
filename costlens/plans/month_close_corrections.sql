-- State of every month at its close (start of the 5th of the next month, UTC) against its present state.
WITH v AS (
    SELECT invoice_id_line, timezone('UTC', extract_timestamp) AS ts, any_value(CAST(date_trunc('month', invoice_date) AS DATE)) AS m,
           coalesce(any_value(net_revenue), 0) AS r, coalesce(any_value(cost_to_serve), 0) AS c
    FROM sales_ledger GROUP BY ALL
),
months AS (SELECT DISTINCT m AS closing, m + INTERVAL 1 MONTH + INTERVAL 4 DAY AS shut FROM v),
closed AS (
    SELECT closing, sum(r) AS r, sum(c) AS c FROM (
        SELECT * FROM months JOIN v ON ts < shut
        QUALIFY row_number() OVER (PARTITION BY closing, invoice_id_line ORDER BY ts DESC) = 1
    ) WHERE m = closing GROUP BY ALL
),
cur AS (
    SELECT v.*, min(ts) OVER (PARTITION BY invoice_id_line) >= m + INTERVAL 1 MONTH + INTERVAL 4 DAY AS late FROM v
    QUALIFY row_number() OVER (PARTITION BY invoice_id_line ORDER BY ts DESC) = 1
),
now AS (
    SELECT m, sum(r) AS r, sum(c) AS c, coalesce(sum(r) FILTER (late), 0) AS lr, coalesce(sum(c) FILTER (late), 0) AS lc,
           count(*) FILTER (late) AS n FROM cur GROUP BY ALL
),
s AS (
    SELECT coalesce(m, closing) AS invoice_month, coalesce(closed.r, 0) AS cr, coalesce(lr, 0) AS lr, coalesce(now.r, 0) AS nr,
           coalesce(closed.c, 0) AS cc, coalesce(lc, 0) AS lc, coalesce(now.c, 0) AS nc, coalesce(n, 0) AS late_lines
    FROM now FULL JOIN closed ON m = closing
)
SELECT invoice_month, cr AS closed_net_revenue, lr AS late_net_revenue, nr - cr - lr AS restated_net_revenue, nr AS current_net_revenue,
       cc AS closed_cost_to_serve, lc AS late_cost_to_serve, nc - cc - lc AS restated_cost_to_serve, nc AS current_cost_to_serve, late_lines
FROM s
