WITH paid AS (
    SELECT customer_id, order_id, max(due_date - billing_date) AS term,
        date_trunc('month', max(paid_date)) AS payment_month
    FROM installment_ledger
    WHERE amount_usd > 0 AND billing_date IS NOT NULL AND due_date IS NOT NULL
    GROUP BY ALL
)
SELECT p.customer_id, p.vintage, count(term) AS invoices, avg(term) AS mean_days,
    CASE WHEN avg(term) > 30 AND avg(term) < 150
        THEN ((100000 * sum(term) // (30 * count(term)) + 5) // 10) / 1e4 ELSE 1
    END AS payment_term
FROM severity_profile p
LEFT JOIN paid
    ON paid.customer_id = p.customer_id
    AND payment_month BETWEEN vintage - INTERVAL 25 MONTH AND vintage - INTERVAL 2 MONTH
GROUP BY p.customer_id, p.vintage
