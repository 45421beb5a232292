SELECT *, if(month < DATE '2024-01-01', 'Train', strftime(month, '%Y/%m')) AS period,
    CASE integrated_band WHEN '1-LOW' THEN 1 WHEN '2-MEDIUM' THEN 2 WHEN '3-HIGH' THEN 3 ELSE -1
    END AS band_no
FROM monitoring_panel_job
WHERE integrated_score IS NOT NULL
