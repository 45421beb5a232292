WITH alerted AS (
    SELECT period, feature, bin, volume, round(lift::VARCHAR::DECIMAL(38, 20), 6) AS shown
    FROM feature_distribution
    WHERE period <> 'Train' AND lift_alert
)
SELECT period,
    row_number() OVER (PARTITION BY period ORDER BY abs(shown - 1) DESC, feature, bin)::INTEGER
        AS alert_rank,
    feature, bin, shown::DOUBLE AS lift, volume, alerted_bins AS alerts, pct_alerted
FROM alerted
JOIN alert_summary USING (period)
QUALIFY alert_rank <= 20
