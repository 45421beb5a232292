WITH bands AS (
    SELECT * FROM band_metrics
    UNPIVOT INCLUDE NULLS (value FOR figure IN (pct_pop, pct_pop_diff_pp, bad_rate,
        bad_rate_diff_pp, pct_bad_share, pct_bad_share_diff_pp, psi_contribution))
), bins AS (
    SELECT * FROM (
        SELECT * REPLACE (volume::DOUBLE AS volume, lift_alert::DOUBLE AS lift_alert)
        FROM feature_metrics
    ) UNPIVOT INCLUDE NULLS
        (value FOR figure IN (pct_pop, pct_pop_diff_pp, volume, lift, lift_alert))
), items AS (
    SELECT 'performance' AS view_name, period, unnest(['ks', 'roc', 'gini']) AS item,
        unnest([ks, auc, gini]) AS metric_value
    FROM model_monitoring_job
    UNION ALL
    SELECT 'band_' || figure, period, band::VARCHAR, value
    FROM bands
    WHERE band IN (1, 2, 3) OR band = -1 AND figure LIKE 'pct_pop%'
        OR band = 100 AND figure = 'psi_contribution'
    UNION ALL SELECT 'bin_' || figure, period, feature || '=' || bin, value FROM bins
    UNION ALL SELECT 'psi_feature', period, feature, psi_feature FROM feature_psi
    UNION ALL SELECT 'psi_within_group', period, feature, psi_within_group FROM feature_psi
    UNION ALL
    SELECT 'migrations', period, previous_band || '>' || current_band, customers
        FROM band_migrations
)
SELECT items.*, year(month)::INTEGER AS reference_year, month(month)::INTEGER AS reference_month
FROM items
JOIN monitored_periods USING (period)
