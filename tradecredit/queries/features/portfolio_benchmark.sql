-- Medians and weights are whole hundredths of a percent.
WITH vintages AS (
    SELECT vintage, sum(months_defaulted) AS defaulted,
        [ceil(median(round(overdue_pct * 100)) FILTER (bucket = 10)),
            ceil(median(round(overdue_pct * 100)) FILTER (bucket = 20)),
            ceil(median(round(overdue_pct * 100)) FILTER (bucket = 30)),
            ceil(median(round(overdue_pct * 100)) FILTER (bucket = 50))]::HUGEINT[] AS m,
        [sum(months_billed * round(share_10 * 100)), sum(months_billed * round(share_20 * 100)),
            sum(months_billed * round(share_30 * 100)),
            sum(months_billed * round(share_50 * 100))]::HUGEINT[] AS w
    FROM severity_buckets
    GROUP BY vintage
    HAVING count(bucket) > 0
), fractions AS (
    SELECT *, list_transform(w, lambda x: ((1000 * x // nullif(defaulted, 0) + 5) // 10) / 1e4)
        AS f,
        (w[1] * m[1] + w[2] * m[2] + w[3] * m[3] + w[4] * m[4]) // nullif(1000 * defaulted, 0) AS s
    FROM vintages
)
SELECT vintage, m[1] / 100 AS median_10, m[2] / 100 AS median_20, m[3] / 100 AS median_30,
    m[4] / 100 AS median_50, f[1] AS fraction_10, f[2] AS fraction_20, f[3] AS fraction_30,
    f[4] AS fraction_50, coalesce(((s + 5) // 10) / 1e4, 0.30) AS portfolio_score
FROM fractions
