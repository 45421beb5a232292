WITH figures AS (
    SELECT customer_id, month, group_id, d.final_limit, g.exposure::DECIMAL(22, 4) AS e,
        g.payment_term::DECIMAL(5, 4) AS t, g.multiplier::DECIMAL(2, 1) AS m,
        g.credit_limit::DECIMAL(24, 4) AS exported, d.credit_limit::DECIMAL(24, 4) AS overlaid,
        d.final_limit::DECIMAL(24, 4) AS capped
    FROM final_limits_job d
    JOIN group_limits g USING (group_id, month)
), effects AS (
    SELECT n.customer_id, n.month, n.group_id, p.final_limit AS previous_limit, n.final_limit,
        (n.capped - p.capped)::DOUBLE AS limit_change,
        round((n.e - p.e) * p.t * p.m, 4)::DOUBLE AS exposure_effect,
        round(n.e * (n.t - p.t) * p.m, 4)::DOUBLE AS term_effect,
        round(n.e * n.t * (n.m - p.m), 4)::DOUBLE AS risk_effect,
        ((n.overlaid - n.exported) - (p.overlaid - p.exported))::DOUBLE AS feed_effect,
        ((n.capped - n.overlaid) - (p.capped - p.overlaid))::DOUBLE AS ceiling_effect
    FROM figures n
    JOIN figures p ON p.customer_id = n.customer_id AND p.month + INTERVAL 1 MONTH = n.month
)
SELECT *,
    CASE greatest(abs(exposure_effect), abs(term_effect), abs(risk_effect), abs(feed_effect),
        abs(ceiling_effect))
        WHEN 0 THEN 'none'
        WHEN abs(exposure_effect) THEN 'exposure'
        WHEN abs(term_effect) THEN 'term'
        WHEN abs(risk_effect) THEN 'risk'
        WHEN abs(feed_effect) THEN 'feed'
        WHEN abs(ceiling_effect) THEN 'ceiling'
    END AS main_driver
FROM effects
