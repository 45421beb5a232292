SELECT month, count(*) AS labelled, count(*) FILTER (bad_1m = 1) AS bads,
    ((100000 * bads // labelled + 5) // 10) / 100 AS bad_rate,
    ((100000 * sum(round(overdue_1m * 100)::HUGEINT) // sum(round(billed_1m * 100)::HUGEINT) + 5)
        // 10) / 100 AS overdue_pct
FROM default_labels_job
WHERE month >= DATE '2022-01-01' AND bad_1m IS NOT NULL
GROUP BY month
