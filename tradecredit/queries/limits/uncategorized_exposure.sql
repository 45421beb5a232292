SELECT month, count(*) FILTER (t.month IS NULL) AS customers,
    sum(credit_limit) FILTER (t.month IS NULL) AS total_limit,
    avg(credit_limit) FILTER (t.month IS NULL) AS avg_limit
FROM final_limits_job
LEFT JOIN top_categories t USING (customer_id, month)
GROUP BY month
