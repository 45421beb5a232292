WITH starts AS (
    SELECT DISTINCT currency, min(valid_from) OVER (PARTITION BY currency = 'CLP') AS first_day
    FROM fx_quotes_clean
), days AS (
    SELECT currency, unnest(generate_series(first_day, $as_of, INTERVAL 1 DAY))::DATE AS rate_date
    FROM starts
), in_force AS (
    SELECT d.currency, d.rate_date, first(q.rate ORDER BY q.valid_from DESC, q.rate DESC) AS rate
    FROM days d
    JOIN fx_quotes_clean q
        ON q.currency = d.currency AND d.rate_date BETWEEN q.valid_from AND q.valid_to
    WHERE q.problem IS NULL
    GROUP BY ALL
)
SELECT d.currency, d.rate_date, coalesce(past.rate, future.rate) AS rate,
    past.rate_date IS DISTINCT FROM d.rate_date AS filled
FROM days d
ASOF LEFT JOIN in_force past ON d.currency = past.currency AND d.rate_date >= past.rate_date
ASOF LEFT JOIN in_force future ON d.currency = future.currency AND d.rate_date <= future.rate_date
