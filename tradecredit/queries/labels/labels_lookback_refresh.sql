WITH relabelled_from AS (
    SELECT least(date_trunc('month', $as_of) - INTERVAL 24 MONTH,
        coalesce(max(vintage) FILTER (run_date = $earlier_run), DATE '0001-01-01')) AS vintage
    FROM features_incremental_load
), stored AS (
    SELECT customer_id, (vintage + INTERVAL 1 MONTH)::DATE AS month,
        if(vintage >= (SELECT vintage FROM relabelled_from), $as_of, $earlier_run) AS run_date
    FROM features_incremental_load
)
SELECT * FROM stored JOIN horizon_outcomes USING (customer_id, month) WHERE run_date = $as_of
UNION ALL
SELECT * FROM stored JOIN earlier_horizon_outcomes USING (customer_id, month)
WHERE run_date = $earlier_run
