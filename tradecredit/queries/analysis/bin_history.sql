WITH cells AS (
    SELECT variable, bin_no, unnest((SELECT list(DISTINCT month) FROM labelled_sample)) AS month
    FROM variable_bins
)
SELECT variable, bin_no, month, count(bad_1m) AS n_rows, count(*) FILTER (bad_1m = 1) AS bads,
    100 * avg(bad_1m) AS bad_rate
FROM cells
LEFT JOIN binned_sample USING (variable, bin_no, month)
GROUP BY ALL
