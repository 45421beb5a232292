-- The billing and the unbilled orders, in cents, within each scored vintage's span.
WITH billing AS (
    SELECT p.customer_id, p.vintage, count(DISTINCT order_month) AS months, sum(cents) AS cents
    FROM severity_profile p
    JOIN ledger_cents l
        ON l.customer_id = p.customer_id AND date_diff('month', order_month, vintage) BETWEEN 0
        AND 24
    WHERE l.cents > 0
    GROUP BY ALL
), unbilled AS (
    SELECT p.customer_id, p.vintage, count(*) AS months,
        sum(round(unbilled_usd * 100)::HUGEINT) AS cents,
        list(strftime(approval_month, '%Y-%m') || printf('=%.2f', unbilled_usd)
            ORDER BY approval_month) AS detail
    FROM severity_profile p
    JOIN unbilled_by_month u
        ON u.customer_id = p.customer_id
        AND date_diff('month', approval_month, vintage) BETWEEN 0 AND 24
    GROUP BY ALL
), destinations AS (
    SELECT customer_id, vintage, max(destination_country) AS destination
    FROM monthly_aging
    JOIN ledger_cents USING (customer_id, order_month)
    WHERE total_amount > 0
    GROUP BY ALL
)
SELECT customer_id, vintage, destination IS NOT DISTINCT FROM 'ZELMARA' AS billing_only,
    coalesce(b.months, 0) AS billing_months, coalesce(b.cents, 0) AS billing_cents,
    coalesce(u.months, 0) AS unbilled_months, coalesce(u.cents, 0) AS unbilled_cents,
    coalesce(u.detail, []) AS unbilled_detail
FROM destinations
LEFT JOIN billing b USING (customer_id, vintage)
LEFT JOIN unbilled u USING (customer_id, vintage)
