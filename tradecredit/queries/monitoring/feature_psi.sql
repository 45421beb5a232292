WITH features AS (
    SELECT period, feature,
        CASE WHEN feature LIKE 'share%' OR feature = 'overdue_pct' THEN 'severity'
            WHEN feature IN ('months_billed', 'months_defaulted', 'history_weight') THEN 'history'
            WHEN feature IN ('exposure', 'payment_term') THEN 'exposure'
            WHEN feature = 'portfolio_score' THEN 'benchmark'
            ELSE 'individual'
        END AS feature_group,
        sum(pct_pop_diff_pp / 100 * ln((pct_pop + 0.01) / (pct_pop - pct_pop_diff_pp + 0.01)))
            AS psi_feature
    FROM feature_distribution
    GROUP BY period, feature
)
SELECT *, if(sum(psi_feature) OVER peers > 1e-9, psi_feature / sum(psi_feature) OVER peers, 0)
    AS psi_within_group
FROM features
WINDOW peers AS (PARTITION BY period, feature_group)
