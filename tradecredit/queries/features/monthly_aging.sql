SELECT customer_id, order_month, vintage, count(*) AS invoices,
    count(*) FILTER (a.overdue_amount > 0) AS late_invoices,
    sum(round(a.total_amount * 100)::HUGEINT) / 100 AS total_amount,
    sum(round(a.overdue_amount * 100)::HUGEINT) / 100 AS overdue_amount,
    coalesce(max(a.worst_delay), 0) AS worst_delay,
    bool_or(a.overdue_amount > 0)::INTEGER AS any_overdue
FROM invoice_aging a
GROUP BY ALL
