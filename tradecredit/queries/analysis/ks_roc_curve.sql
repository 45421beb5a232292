SELECT DISTINCT fold, adjusted_score AS threshold, cume_dist() OVER downward AS population_share,
    sum(bad_1m) OVER downward / nullif(sum(bad_1m) OVER whole, 0) AS true_positive_rate,
    sum(1 - bad_1m) OVER downward / nullif(sum(1 - bad_1m) OVER whole, 0) AS false_positive_rate,
    true_positive_rate - false_positive_rate AS ks_gap
FROM labelled_sample
WINDOW whole AS (PARTITION BY fold), downward AS (PARTITION BY fold ORDER BY adjusted_score DESC)
