WITH numbers AS (
    SELECT bad_1m, unnest(['width', 'width', 'width', 'width', 'explicit']) AS scheme,
        unnest(['adjusted_score', 'overdue_pct', 'exposure', 'payment_term', 'overdue_pct'])
            AS variable,
        unnest([adjusted_score, overdue_pct, exposure, payment_term, overdue_pct])::DECIMAL(24, 6)
            AS value
    FROM labelled_sample
), ranges AS (
    SELECT scheme, variable, min(value) AS low, max(value) AS high, unnest([1, 2, 3, 4, 5]) AS n
    FROM numbers
    GROUP BY scheme, variable
), bins AS (
    SELECT *, if(scheme = 'width', low + (high - low) * (n - 1) * 0.2, [0, 10, 20, 30, 50][n]) AS a,
        if(scheme = 'width', low + (high - low) * n * 0.2, [10, 20, 30, 50, 100][n]) AS b
    FROM ranges
)
SELECT v.scheme, v.variable, if(value IS NULL, -1, coalesce(n, 0)) AS bin_no,
    a::DOUBLE AS lower_edge, b::DOUBLE AS upper_edge, count(*) AS n_rows,
    100 * avg(bad_1m) AS bad_rate
FROM numbers v
LEFT JOIN bins
    ON bins.scheme = v.scheme AND bins.variable = v.variable AND value <= b
    AND value > if(bins.scheme = 'width' AND n = 1, a - 1, a)
GROUP BY ALL
