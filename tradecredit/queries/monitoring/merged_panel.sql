WITH versions AS (
    SELECT 1 AS run, * FROM earlier_monitoring_panel_job
    UNION ALL
    SELECT 2, * FROM monitoring_panel_job
), runs AS (
    SELECT customer_id, month, min(run) AS first_run, max(run) AS last_run
        FROM versions GROUP BY ALL
)
SELECT r.customer_id, r.month, a.total_amount, a.overdue_amount, a.overdue_pct, a.months_billed,
    a.months_defaulted, a.share_10, a.share_20, a.share_30, a.share_50, a.score, a.history_weight,
    a.exposure, a.payment_term, a.median_10, a.median_20, a.median_30, a.median_50,
    a.portfolio_score, b.integrated_score, b.integrated_band, b.final_limit, b.final_limit_local,
    b.bad_1m
FROM runs r
JOIN versions a ON a.customer_id = r.customer_id AND a.month = r.month AND a.run = first_run
JOIN versions b ON b.customer_id = r.customer_id AND b.month = r.month AND b.run = last_run
