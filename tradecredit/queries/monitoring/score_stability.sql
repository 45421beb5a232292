WITH shares AS (
    SELECT *, n_rows / all_rows + 0.0001 AS share FROM band_cells
), indexes AS (
    SELECT c.period, sum((c.share - t.share) * ln(c.share / t.share)) AS psi_baseline,
        sum((c.share - p.share) * ln(c.share / p.share)) AS psi_rolling
    FROM shares c
    LEFT JOIN shares t ON t.band = c.band AND t.period = 'Train'
    LEFT JOIN shares p ON p.band = c.band AND p.period = c.previous_period
    GROUP BY c.period
), movement AS (
    SELECT period, 100 * avg((current_band < previous_band)::INTEGER) AS pct_improved,
        100 * avg((current_band = previous_band)::INTEGER) AS pct_maintained,
        100 * avg((current_band > previous_band)::INTEGER) AS pct_worsened
    FROM band_steps
    GROUP BY period
)
SELECT indexes.*,
    CASE WHEN psi_baseline < 0.10 THEN 'stable' WHEN psi_baseline < 0.25 THEN 'moderate'
        WHEN psi_baseline >= 0.25 THEN 'significant' END AS psi_baseline_class,
    CASE WHEN psi_rolling < 0.10 THEN 'stable' WHEN psi_rolling < 0.25 THEN 'moderate'
        WHEN psi_rolling >= 0.25 THEN 'significant' END AS psi_rolling_class,
    pct_improved, pct_maintained, pct_worsened
FROM indexes
LEFT JOIN movement USING (period)
