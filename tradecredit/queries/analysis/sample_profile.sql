SELECT coalesce(s.fold, 'all') AS fold, count(*) AS n_rows,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (bad_1m = 0) AS goods, count(*) FILTER (bad_1m = 1) AS bads,
    count(*) - count(adjusted_score) AS null_scores, 100 * avg(bad_1m) AS bad_rate,
    avg(adjusted_score) AS score_mean, stddev_samp(adjusted_score) AS score_stddev,
    min(adjusted_score) AS score_min, quantile_cont(adjusted_score, 0.25) AS score_p25,
    quantile_cont(adjusted_score, 0.5) AS score_p50,
    quantile_cont(adjusted_score, 0.75) AS score_p75,
    max(adjusted_score) AS score_max
FROM labelled_sample s
GROUP BY ROLLUP (s.fold)
HAVING count(*) > 0
