WITH capped AS (
    SELECT *, round(credit_limit::DECIMAL(24, 4) - final_limit::DECIMAL(24, 4), 2) AS reduction
    FROM final_limits_job
    WHERE final_limit < credit_limit
)
SELECT month, customer_id,
    row_number() OVER (PARTITION BY month ORDER BY reduction DESC, customer_id)::INTEGER
        AS reduction_rank,
    band, top_category, own_ceiling, credit_limit, final_limit, reduction::DOUBLE AS reduction_usd,
    100 * (credit_limit - final_limit) / credit_limit AS pct_reduction,
    if(domestic_limit IS NULL, 'export_only', 'shared') AS market_type
FROM capped
LEFT JOIN group_ceilings USING (customer_id, month)
