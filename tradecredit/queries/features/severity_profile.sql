-- Percentages are cut off at the third decimal before they are rounded to the second.
WITH months AS (
    SELECT *, round(total_amount * 100)::HUGEINT AS total,
        round(overdue_amount * 100)::HUGEINT AS overdue,
        round(0.001 * (100000 * overdue // total)::DECIMAL(30), 2) AS pct
    FROM monthly_aging
    WHERE total_amount > 0
)
SELECT customer_id, vintage, sum(m.invoices)::BIGINT AS invoices,
    sum(total) / 100 AS total_amount, sum(overdue) / 100 AS overdue_amount,
    round(0.001 * (100000 * sum(overdue) // sum(total))::DECIMAL(30), 2)::DOUBLE AS overdue_pct,
    max(m.worst_delay) AS worst_delay, max(m.any_overdue) AS any_overdue,
    count(*) AS months_billed, count(*) FILTER (pct >= 10) AS months_defaulted,
    round(100 * count(*) FILTER (pct >= 10 AND pct < 20) / count(*), 2) AS share_10,
    round(100 * count(*) FILTER (pct >= 20 AND pct < 30) / count(*), 2) AS share_20,
    round(100 * count(*) FILTER (pct >= 30 AND pct < 50) / count(*), 2) AS share_30,
    round(100 * count(*) FILTER (pct >= 50) / count(*), 2) AS share_50,
    bool_or(order_month = vintage)::INTEGER AS transacted
FROM months m
GROUP BY customer_id, vintage
