WITH aged AS (
    SELECT *,
        CASE WHEN baseline_date > cut_off THEN 0
            WHEN paid_date < cut_off THEN paid_date - baseline_date
            ELSE cut_off - baseline_date
        END::INTEGER AS days_late
    FROM ledger_cents
    JOIN pending_vintages ON order_month BETWEEN first_counted_month AND vintage
)
SELECT order_id, vintage, customer_id, order_month, sum(cents) / 100 AS total_amount,
    coalesce(sum(cents) FILTER (days_late > 7), 0) / 100 AS overdue_amount,
    max(days_late) AS worst_delay,
    max(days_late) FILTER (pay_rank = 1) AS first_delay,
    max(days_late) FILTER (pay_rank > 1) AS other_delay
FROM aged
GROUP BY ALL
