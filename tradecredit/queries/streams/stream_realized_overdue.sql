SELECT customer_id, order_month, count(*) AS n_installments,
    count(*) FILTER (is_overdue) AS n_overdue, sum(cents) / 100 AS billed,
    coalesce(sum(cents) FILTER (is_overdue), 0) / 100 AS overdue
FROM realized_charges
GROUP BY ALL
