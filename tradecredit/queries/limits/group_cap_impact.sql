WITH groups AS (
    SELECT month, group_id, max(credit_limit)::DECIMAL(24, 4) AS before,
        (max(final_limit) FILTER (credit_limit IS NOT NULL))::DECIMAL(24, 4) AS after
    FROM final_limits_job
    GROUP BY month, group_id
)
SELECT month, count(*) AS n_groups, count(*) FILTER (before IS NULL) AS groups_without_limit,
    count(*) FILTER (after < before) AS capped_groups, 100 * capped_groups / n_groups AS pct_capped,
    sum(before)::DOUBLE AS total_before, sum(after)::DOUBLE AS total_after,
    coalesce(sum(before - after) FILTER (after < before), 0)::DOUBLE AS reduction_usd,
    100 * reduction_usd / nullif(total_before, 0) AS pct_reduction
FROM groups
GROUP BY month
