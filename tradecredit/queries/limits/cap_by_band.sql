SELECT month, band, count(*) AS customers, count(*) FILTER (final_limit < credit_limit) AS capped,
    100 * capped / customers AS pct_capped,
    sum(credit_limit) AS total_before, sum(final_limit) AS total_after,
    (sum(credit_limit::DECIMAL(24, 4)) - sum(final_limit::DECIMAL(24, 4)))::DOUBLE AS reduction_usd,
    avg(credit_limit - final_limit) FILTER (final_limit < credit_limit) AS avg_reduction
FROM final_limits_job
WHERE final_limit IS NOT NULL
GROUP BY month, band
