SELECT customer_id, month, vintage, country, total_amount, overdue_amount, overdue_pct,
    months_billed, months_defaulted, share_10, share_20, share_30, share_50, transacted, score,
    history_weight, exposure, exposure_local, payment_term, median_10, median_20, median_30,
    median_50, portfolio_score, adjusted_score, band, integrated_score, integrated_band,
    credit_limit, credit_limit_local, final_limit, final_limit_local,
    l.* EXCLUDE (customer_id, month)
FROM (SELECT *, (month - INTERVAL 1 MONTH)::DATE AS vintage FROM final_limits_job)
LEFT JOIN customer_features_job USING (customer_id, vintage)
LEFT JOIN portfolio_benchmark USING (vintage)
LEFT JOIN default_labels_job l USING (customer_id, month)
