WITH buyers AS (
    SELECT month, top_category, credit_limit, final_limit
    FROM final_limits_job
    JOIN top_categories USING (customer_id, month)
)
SELECT c.month, category, ceiling_usd, count(final_limit) AS scored_customers,
    count(*) FILTER (final_limit < credit_limit) AS capped,
    100 * capped / nullif(scored_customers, 0) AS pct_capped,
    coalesce(sum(credit_limit - final_limit) FILTER (final_limit < credit_limit), 0)
        AS reduction_usd
FROM category_backfill_job c
LEFT JOIN buyers b ON b.month = c.month AND top_category = category
GROUP BY c.month, category, ceiling_usd
