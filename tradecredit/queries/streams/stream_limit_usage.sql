WITH decisions AS (
    SELECT *, min(final_limit) OVER (PARTITION BY group_id, month) AS group_limit
    FROM final_limits_job
)
SELECT group_id, month, count(*) AS order_rows,
    sum(amount_usd::DECIMAL(24, 2))::DOUBLE AS ordered_usd, group_limit,
    (ordered_usd > group_limit) IS TRUE AS breached
FROM categorized_orders o
JOIN decisions d ON d.customer_id = o.customer_id AND d.month = date_trunc('month', opened_date)
GROUP BY group_id, month, group_limit
