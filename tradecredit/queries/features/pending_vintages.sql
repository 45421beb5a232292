WITH months AS (
    SELECT unnest(range(min(order_month), date_trunc('month', $as_of), INTERVAL 1 MONTH))::DATE
        AS vintage
    FROM ledger_cents
)
SELECT vintage, last_day(vintage) AS cut_off,
    (vintage - INTERVAL 11 MONTH)::DATE AS first_counted_month
FROM months
