WITH charges AS MATERIALIZED (
    SELECT row_number() OVER () AS charge, *
    FROM ledger_cents
    WHERE amount_usd > 0 AND billing_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(billing_date)) - INTERVAL 1 MONTH,
        date_trunc('month', $as_of) - INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month
    FROM charges
), states AS (
    SELECT charge, customer_id, cents, month, last_day(month) - baseline_date AS days,
        CASE WHEN billing_date > last_day(month) THEN 'unbilled'
            WHEN paid_date <= last_day(month) THEN 'paid'
            WHEN days IS NULL OR days <= 7 THEN 'current' WHEN days <= 30 THEN '8-30'
            WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE '91+'
        END AS to_state
    FROM charges, calendar
), moves AS (
    SELECT *, lag(to_state) OVER (PARTITION BY charge ORDER BY month) AS from_state FROM states
), totals AS (
    SELECT month, coalesce(band, 'unscored') AS band, from_state, to_state,
        count(*) AS n_installments, sum(cents) AS cents
    FROM moves
    LEFT JOIN risk_scores USING (customer_id, month)
    WHERE from_state != 'paid' AND to_state != 'unbilled'
    GROUP BY ALL
)
SELECT month, band, from_state, to_state, n_installments, cents / 100 AS amount_usd,
    cents / sum(cents) OVER (PARTITION BY month, band, from_state) AS roll_rate
FROM totals
