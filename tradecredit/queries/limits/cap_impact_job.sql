SELECT month, count(*) AS customers, count(DISTINCT group_id) AS n_groups,
    count(*) FILTER (final_limit < credit_limit) AS capped,
    count(*) FILTER (final_limit = credit_limit) AS uncapped,
    count(*) FILTER (final_limit IS NULL) AS no_final_limit,
    100 * capped / customers AS pct_capped, 100 * uncapped / customers AS pct_uncapped,
    coalesce(sum(credit_limit - final_limit) FILTER (final_limit < credit_limit), 0)
        AS reduction_usd,
    sum(credit_limit) AS total_before, sum(final_limit) AS total_after,
    100 * (total_before - total_after) / nullif(total_before, 0) AS pct_reduction,
    avg(credit_limit) AS avg_before, avg(final_limit) AS avg_after
FROM final_limits_job
GROUP BY month
