WITH figures AS (
    SELECT period, band, month, 100 * n_rows / all_rows AS pct_pop,
        100 * bads / nullif(labelled, 0) AS bad_rate, 100 * bads / nullif(all_bads, 0) AS bad_share
    FROM band_cells
    UNION ALL
    SELECT period, 100, month, 100, 100 * all_bads / nullif(all_labelled, 0), 100
    FROM monitored_periods
)
SELECT c.period, c.band, c.month,
    CASE c.band WHEN 1 THEN '1-LOW' WHEN 2 THEN '2-MEDIUM' WHEN 3 THEN '3-HIGH'
        WHEN -1 THEN 'Missing' ELSE 'TOTAL' END AS band_name,
    c.pct_pop, c.pct_pop - t.pct_pop AS pct_pop_diff_pp,
    c.bad_rate, if(c.period = 'Train', 0, c.bad_rate - t.bad_rate) AS bad_rate_diff_pp,
    c.bad_share AS pct_bad_share,
    if(c.period = 'Train', 0, c.bad_share - t.bad_share) AS pct_bad_share_diff_pp,
    if(c.band = 100, s.psi_baseline,
        (c.pct_pop - t.pct_pop) / 100 * ln((c.pct_pop + 0.01) / (t.pct_pop + 0.01)))
        AS psi_contribution
FROM figures c
JOIN figures t ON t.band = c.band AND t.period = 'Train'
JOIN score_stability s ON s.period = c.period
WHERE c.pct_pop > 0 OR t.pct_pop > 0
