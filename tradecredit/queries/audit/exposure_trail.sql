SELECT p.customer_id, vintage, order_month, count(DISTINCT order_id) AS invoices,
    sum(cents) / 100 AS billed,
    avg(sum(cents) / 100) OVER (PARTITION BY p.customer_id, vintage ORDER BY order_month)
        AS running_mean
FROM severity_profile p
JOIN ledger_cents l
    ON l.customer_id = p.customer_id AND order_month BETWEEN vintage - INTERVAL 24 MONTH AND vintage
WHERE cents > 0 AND date_diff('month', vintage, $as_of) IN (1, 2)
GROUP BY p.customer_id, vintage, order_month
