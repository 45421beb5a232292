WITH feed AS (
    SELECT reference_month AS month, count(*) AS sent, count(*) - count(d.month) AS unmatched
    FROM cross_market x
    LEFT JOIN final_limits_job d ON d.customer_id = x.customer_id AND d.month = reference_month
    GROUP BY reference_month
)
SELECT month, count(*) AS n_rows, count(d.domestic_limit) AS overlaid_rows,
    count(DISTINCT d.group_id) FILTER (d.domestic_limit IS NOT NULL) AS overlaid_groups,
    count(*) FILTER (inherited) AS inherited_rows, count(d.market_scope) AS shared_rows,
    count(d.market_scope) FILTER (d.domestic_limit IS NULL) AS shared_without_limit,
    count(*) FILTER ((d.market_scope IS NULL) <> (d.domestic_id IS NULL)) AS scope_mismatches,
    count(*) - count(d.integrated_score) AS null_scores,
    count(*) FILTER (d.integrated_score NOT BETWEEN 0 AND 1) AS scores_out_of_range,
    count(*) - count(final_limit) AS no_final_limit,
    count(*) FILTER (final_limit < d.credit_limit) AS capped_rows,
    coalesce(max(sent), 0) AS feed_rows, coalesce(max(unmatched), 0) AS unmatched_feed_rows
FROM final_limits_job d
JOIN market_overlay USING (customer_id, month)
LEFT JOIN feed USING (month)
GROUP BY month
