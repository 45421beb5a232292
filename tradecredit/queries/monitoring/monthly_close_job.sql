WITH stored AS (
    SELECT 'features' AS table_name, vintage AS month, customer_id FROM customer_features_job
    UNION ALL SELECT 'portfolio', vintage, NULL FROM portfolio_benchmark
    UNION ALL SELECT 'category_limits', month, NULL FROM category_backfill_job
    UNION ALL SELECT 'top_categories', month, customer_id FROM top_categories
    UNION ALL SELECT 'decisions', month, customer_id FROM final_limits_job
    UNION ALL SELECT 'default_labels', month, customer_id FROM default_labels_job
    UNION ALL SELECT 'panel', month, customer_id FROM monitoring_panel_job
    UNION ALL SELECT 'period_metrics', month, NULL FROM model_monitoring_job
    UNION ALL SELECT 'band_metrics', month, NULL FROM band_metrics
    UNION ALL SELECT 'feature_metrics', month, NULL FROM feature_metrics
    UNION ALL SELECT 'band_migrations', month, NULL FROM band_migrations
)
SELECT table_name, count(*) AS n_rows, min(month) AS first_month, max(month) AS last_month,
    count(DISTINCT month) AS months, nullif(count(DISTINCT customer_id), 0) AS customers,
    0::BIGINT AS duplicate_keys
FROM stored
GROUP BY table_name
