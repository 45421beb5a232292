WITH scores AS (
    SELECT *, unnest(['adjusted_score', 'integrated_score']) AS score_name,
        unnest([adjusted_score, integrated_score]) AS value
    FROM monitoring_panel_job
    WHERE month >= DATE '2022-01-01'
), outcomes AS (
    SELECT score_name, value, month,
        if(month < DATE '2024-01-01', 'In-Time', 'Out-of-Time') AS fold,
        unnest([1, 3, 6, 9, 12]) AS horizon,
        unnest([bad_1m, bad_3m, bad_6m, bad_9m, bad_12m]) AS bad
    FROM scores
), ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank,
        sum(bad) OVER upward / nullif(sum(bad) OVER whole, 0)
            - sum(1 - bad) OVER upward / nullif(sum(1 - bad) OVER whole, 0) AS gap
    FROM outcomes
    WHERE value IS NOT NULL AND bad IS NOT NULL
        AND month + to_months(horizon) <= date_trunc('month', $as_of)
    WINDOW whole AS (PARTITION BY score_name, horizon, fold),
        upward AS (PARTITION BY score_name, horizon, fold ORDER BY value)
)
SELECT score_name, horizon, fold, count(*) AS samples, 100 * avg(bad) AS bad_rate,
    max(abs(gap)) AS ks,
    (sum(mean_rank * bad) - sum(bad) * (sum(bad) + 1) / 2) / nullif(sum(bad) * sum(1 - bad), 0)
        AS auc
FROM ranked
GROUP BY ALL
