SELECT period, max(r.month) AS month, count(*) AS all_rows, count(bad_1m) AS all_labelled,
    count(*) FILTER (bad_1m = 1) AS all_bads,
    lag(period) OVER (ORDER BY max(r.month)) AS previous_period,
    lag(max(r.month)) OVER (ORDER BY max(r.month)) AS previous_month
FROM monitored_rows r
GROUP BY period
