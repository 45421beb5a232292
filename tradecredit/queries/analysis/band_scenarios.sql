SELECT customer_id, month, adjusted_score, band,
    CASE WHEN adjusted_score <= 0.02 THEN '1-LOW' WHEN adjusted_score <= 0.3993 THEN '2-MEDIUM'
        ELSE '3-HIGH' END AS band_wide,
    CASE WHEN adjusted_score <= 0.01 THEN '1-LOW' WHEN adjusted_score <= 0.30 THEN '2-MEDIUM'
        ELSE '3-HIGH' END AS band_strict,
    bad_1m, overdue_pct, months_billed, months_defaulted, share_10, share_20, share_30, share_50
FROM monitoring_panel_job
WHERE month >= DATE '2022-01-01'
