-- Each sample row once per studied variable, with the bin that it falls in.
WITH numbers AS (
    SELECT month, bad_1m,
        unnest(['adjusted_score', 'overdue_pct', 'months_billed', 'months_defaulted',
            'history_weight', 'exposure', 'payment_term', 'transacted']) AS variable,
        unnest([adjusted_score, overdue_pct, months_billed, months_defaulted,
            history_weight, exposure, payment_term, transacted]::DOUBLE[]) AS value
    FROM labelled_sample
), sorted AS (
    SELECT variable, count(*) - 1 AS last, list(value::DECIMAL(24, 6) ORDER BY value) AS v
    FROM numbers
    WHERE value IS NOT NULL
    GROUP BY variable
    HAVING count(DISTINCT value) > 10
), edges AS (
    SELECT DISTINCT variable,
        (v[k * last // 5 + 1] * (5 - k * last % 5)::INTEGER * 0.2
            + v[(k * last + 4) // 5 + 1] * (k * last % 5)::INTEGER * 0.2)::VARCHAR::DOUBLE AS edge
    FROM (SELECT *, unnest(range(6)) AS k FROM sorted)
), intervals AS (
    SELECT variable, edge, lead(edge) OVER upward AS next_edge,
        if(row_number() OVER upward = 1, '-inf'::DOUBLE, edge) AS above
    FROM edges
    WINDOW upward AS (PARTITION BY variable ORDER BY edge)
), binned AS (
    SELECT month, bad_1m, n.variable, NULL::VARCHAR AS category,
        coalesce(edge, value) AS lower_edge,
        coalesce(next_edge, value) AS upper_edge
    FROM numbers n
    LEFT JOIN intervals i ON i.variable = n.variable AND value > above AND value <= next_edge
    UNION ALL SELECT month, bad_1m, 'band', band, NULL, NULL FROM labelled_sample
    UNION ALL SELECT month, bad_1m, 'country', country, NULL, NULL FROM labelled_sample
)
SELECT *, category IS NULL AND lower_edge IS NULL AS is_missing,
    dense_rank() OVER (
        PARTITION BY variable ORDER BY category NULLS LAST, lower_edge NULLS LAST)::INTEGER
            AS bin_no
FROM binned
