SELECT period, max(r.month) AS month, count(*) AS customers,
    count(*) FILTER (band_no = 1) AS n_low, count(*) FILTER (band_no = 2) AS n_medium,
    count(*) FILTER (band_no = 3) AS n_high, 100 * n_low / customers AS pct_low,
    100 * n_medium / customers AS pct_medium, 100 * n_high / customers AS pct_high,
    avg(integrated_score) AS avg_score, median(integrated_score) AS median_score,
    avg(final_limit) AS avg_limit, median(final_limit) AS median_limit,
    sum(final_limit) AS total_limit, avg(final_limit_local) AS avg_limit_local,
    median(final_limit_local) AS median_limit_local, sum(final_limit_local) AS total_limit_local,
    sum(total_amount) AS billed_usd, sum(overdue_amount) AS overdue_usd,
    100 * overdue_usd / billed_usd AS overdue_pct
FROM monitored_rows r
GROUP BY period
