-- AUC is the rank-sum statistic, with tied rows sharing their mean rank.
WITH ranked AS (
    SELECT period, bad_1m, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank,
        sum(bad_1m) OVER upward / nullif(sum(bad_1m) OVER whole, 0)
            - sum(1 - bad_1m) OVER upward / nullif(sum(1 - bad_1m) OVER whole, 0) AS gap
    FROM monitored_rows
    WHERE bad_1m IS NOT NULL
    WINDOW whole AS (PARTITION BY period), upward AS (PARTITION BY period ORDER BY integrated_score)
), power AS (
    SELECT period, max(abs(gap)) AS ks,
        (sum(mean_rank * bad_1m) - sum(bad_1m) * (sum(bad_1m) + 1) / 2)
            / nullif(sum(bad_1m) * sum(1 - bad_1m), 0) AS auc
    FROM ranked
    GROUP BY period
), rates AS (
    SELECT period, count(bad_1m) AS labelled, 100 * avg(bad_1m) AS bad_rate,
        100 * avg(bad_1m) FILTER (band_no = 1) AS bad_rate_low,
        100 * avg(bad_1m) FILTER (band_no = 2) AS bad_rate_medium,
        100 * avg(bad_1m) FILTER (band_no = 3) AS bad_rate_high
    FROM monitored_rows
    GROUP BY period
)
SELECT rates.*, bad_rate_low / nullif(bad_rate, 0) AS lift_low,
    bad_rate_medium / nullif(bad_rate, 0) AS lift_medium,
    bad_rate_high / nullif(bad_rate, 0) AS lift_high, ks, auc, 2 * auc - 1 AS gini
FROM rates
LEFT JOIN power USING (period)
