WITH first_run AS (
    SELECT *, $earlier_run AS run_date
    FROM earlier_customer_features_job
    LEFT JOIN earlier_portfolio_benchmark USING (vintage)
), both_runs AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT *, $as_of
    FROM customer_features_job
    LEFT JOIN portfolio_benchmark USING (vintage)
    WHERE vintage > (SELECT coalesce(max(vintage), DATE '0001-01-01') FROM first_run)
)
SELECT customer_id, vintage, run_date, total_amount, overdue_amount, months_billed, score, exposure,
    exposure_local, payment_term, group_id, portfolio_score
FROM both_runs
