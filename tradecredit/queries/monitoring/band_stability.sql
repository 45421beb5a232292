SELECT total.period, total.month, low.pct_pop AS pct_low, low.pct_pop_diff_pp AS low_diff_pp,
    medium.pct_pop AS pct_medium, medium.pct_pop_diff_pp AS medium_diff_pp,
    high.pct_pop AS pct_high, high.pct_pop_diff_pp AS high_diff_pp,
    total.psi_contribution AS psi_total, total.bad_rate, total.bad_rate_diff_pp
FROM band_metrics total
LEFT JOIN band_metrics low ON low.period = total.period AND low.band = 1
LEFT JOIN band_metrics medium ON medium.period = total.period AND medium.band = 2
LEFT JOIN band_metrics high ON high.period = total.period AND high.band = 3
WHERE total.band = 100
