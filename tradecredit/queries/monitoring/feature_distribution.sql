WITH cells AS (
    SELECT period, v.feature,
        CASE WHEN value IS NULL THEN 'Missing' ELSE coalesce(b.bin, printf('%.6f', value)) END
            AS bin,
        count(*) AS volume, count(bad_1m) AS labelled, count(*) FILTER (bad_1m = 1) AS bads
    FROM monitored_values v
    LEFT JOIN baseline_bins b
        ON b.feature = v.feature AND NOT discrete
        AND value > coalesce(lower_edge, '-inf') AND value <= coalesce(upper_edge, 'inf')
    GROUP BY ALL
), baseline AS (
    SELECT feature, bin, 100 * volume / all_rows AS baseline_pct
    FROM cells
    JOIN monitored_periods USING (period)
    WHERE period = 'Train'
), shown AS (
    SELECT period, feature, bin FROM cells
    UNION
    SELECT unnest((SELECT list(period) FROM monitored_periods)), feature, bin FROM baseline
)
SELECT period, feature, bin, coalesce(c.volume, 0) AS volume,
    100 * coalesce(c.volume, 0) / all_rows AS pct_pop,
    pct_pop - coalesce(baseline_pct, 0) AS pct_pop_diff_pp,
    bads * all_labelled / nullif(labelled * all_bads, 0) AS lift,
    CASE WHEN lift IS NOT NULL THEN 2 * bads * all_labelled < labelled * all_bads
        OR bads * all_labelled > 2 * labelled * all_bads END AS lift_alert
FROM shown
JOIN monitored_periods USING (period)
LEFT JOIN cells c USING (period, feature, bin)
LEFT JOIN baseline USING (feature, bin)
