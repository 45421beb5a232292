SELECT period, feature, feature_group, round(psi_feature, 4) AS psi, psi_within_group,
    CASE WHEN psi_feature < 0.10 THEN 'stable' WHEN psi_feature < 0.25 THEN 'moderate'
        ELSE 'significant' END AS psi_class,
    row_number() OVER (PARTITION BY period ORDER BY psi DESC, feature)::INTEGER AS drift_rank
FROM feature_psi
WHERE period <> 'Train'
QUALIFY dense_rank() OVER (ORDER BY period DESC) <= 6
