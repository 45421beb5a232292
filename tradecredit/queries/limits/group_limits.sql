WITH groups AS (
    SELECT group_id, month, count(*) AS members, sum(exposure::DECIMAL(24, 4)) AS usd,
        sum(exposure_local::DECIMAL(24, 2)) AS local, max(payment_term)::DECIMAL(5, 4) AS term,
        max(adjusted_score) AS worst_score,
        CASE WHEN worst_score <= 0.02 THEN 1.2 WHEN worst_score <= 0.30 THEN 1.1 ELSE 0.9
        END AS factor
    FROM risk_scores
    JOIN customer_features_job USING (customer_id, vintage)
    GROUP BY group_id, month
)
SELECT group_id, month, members, usd::DOUBLE AS exposure, term::DOUBLE AS payment_term, worst_score,
    factor::DOUBLE AS multiplier, round(usd * term * factor, 4)::DOUBLE AS credit_limit,
    round(local * term * factor, 4)::DOUBLE AS credit_limit_local
FROM groups
