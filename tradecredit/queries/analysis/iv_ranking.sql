SELECT variable, count(*) AS bins, sum(iv_part) AS iv,
    CASE WHEN iv < 0.02 THEN 'none' WHEN iv < 0.1 THEN 'weak' WHEN iv < 0.3 THEN 'medium'
        WHEN iv < 0.5 THEN 'strong' ELSE 'very strong' END AS strength,
    covar_pop(woe, bin_no) / nullif(var_pop(bin_no), 0) AS slope,
    avg(woe) - slope * avg(bin_no - 1) AS intercept,
    CASE WHEN bins = 1 THEN NULL WHEN min(woe) = max(woe) THEN 0 ELSE corr(woe, bin_no) ** 2
    END AS r_squared
FROM bivariate_report_job
GROUP BY variable
