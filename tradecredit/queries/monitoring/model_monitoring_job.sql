SELECT * EXCLUDE (labelled), 'export' AS market, 'monitoring_metrics' AS metric_key
FROM portfolio_summary
JOIN period_discrimination USING (period)
JOIN score_stability USING (period)
