WITH arrived AS (
    SELECT order_id, count(*) AS received FROM installments WHERE order_id IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT order_id, count(*) AS n, sum(cents) AS cents, sum(cents) FILTER (is_overdue) AS late
    FROM realized_charges
    GROUP BY ALL
)
SELECT a.order_id, received, o.order_id IS NOT NULL AS matched, customer_id,
    date_trunc('month', opened_date)::DATE AS order_month, coalesce(n, 0) AS n_installments,
    coalesce(cents, 0) / 100 AS billed, coalesce(late, 0) / 100 AS overdue
FROM arrived a
LEFT JOIN latest_orders o ON o.order_id = a.order_id
LEFT JOIN counted c ON c.order_id = a.order_id
