SELECT period, month, count(*) FILTER (lift_alert) AS alerted_bins,
    count(lift) - alerted_bins AS normal_bins, count(*) - count(lift) AS unlabelled_bins,
    100 * avg(lift_alert::INTEGER) AS pct_alerted
FROM feature_metrics
GROUP BY period, month
