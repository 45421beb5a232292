WITH setters AS (
    SELECT group_id, month, min(customer_id) AS ceiling_member_id,
        first(top_category ORDER BY customer_id) AS ceiling_category
    FROM group_ceilings
    WHERE own_ceiling = group_ceiling
    GROUP BY ALL
)
SELECT d.customer_id, d.month, d.group_id, f.months_billed, f.score, f.history_weight, f.exposure,
    f.payment_term, d.adjusted_score, d.band, g.exposure AS group_exposure,
    g.payment_term AS group_term,
    first_value(d.customer_id) OVER (
        PARTITION BY d.group_id, d.month ORDER BY f.payment_term DESC, d.customer_id
    ) AS term_member_id,
    g.multiplier,
    first_value(d.customer_id) OVER (
        PARTITION BY d.group_id, d.month ORDER BY d.adjusted_score DESC, d.customer_id
    ) AS risk_member_id,
    g.credit_limit AS export_limit, d.domestic_limit, d.credit_limit, c.group_ceiling,
    s.ceiling_member_id, s.ceiling_category, d.final_limit
FROM final_limits_job d
JOIN customer_features_job f
    ON f.customer_id = d.customer_id AND f.vintage = (d.month - INTERVAL 1 MONTH)::DATE
JOIN group_limits g ON g.group_id = d.group_id AND g.month = d.month
LEFT JOIN group_ceilings c ON c.customer_id = d.customer_id AND c.month = d.month
LEFT JOIN setters s ON s.group_id = c.group_id AND s.month = c.month
