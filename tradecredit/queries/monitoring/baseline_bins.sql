WITH sorted AS (
    SELECT feature, count(DISTINCT value) <= 6 AS discrete, count(*) - 1 AS last,
        list(DISTINCT value) AS seen, list(value::DECIMAL(24, 6) ORDER BY value) AS v
    FROM monitored_values
    WHERE period = 'Train' AND value IS NOT NULL
    GROUP BY feature
), edges AS (
    SELECT DISTINCT feature,
        (v[k * last // 5 + 1] * (5 - k * last % 5)::INTEGER * 0.2
            + v[(k * last + 4) // 5 + 1] * (k * last % 5)::INTEGER * 0.2)::VARCHAR::DOUBLE AS edge
    FROM (SELECT *, unnest(range(6)) AS k FROM sorted WHERE NOT discrete)
), intervals AS (
    SELECT feature, row_number() OVER upward AS n, edge, lead(edge) OVER upward AS next_edge,
        lead(edge, 2) OVER upward IS NULL AS is_last
    FROM edges
    WINDOW upward AS (PARTITION BY feature ORDER BY edge)
)
SELECT feature, 'B' || n AS bin, false AS discrete, if(n = 1, NULL, edge) AS lower_edge,
    if(is_last, NULL, next_edge) AS upper_edge
FROM intervals
WHERE next_edge IS NOT NULL
UNION ALL
SELECT feature, printf('%.6f', value), true, value, value
FROM (SELECT feature, unnest(seen) AS value FROM sorted WHERE discrete)
