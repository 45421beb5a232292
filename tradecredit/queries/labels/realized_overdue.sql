SELECT customer_id, order_month, count(DISTINCT order_id) AS invoices, sum(cents) / 100 AS billed,
    coalesce(sum(cents) FILTER (is_overdue), 0) / 100 AS overdue
FROM realized_charges
GROUP BY ALL
