-- AUC is the area under the ROC curve, by trapezoids.
WITH points AS (
    SELECT *,
        (false_positive_rate - lag(false_positive_rate, 1, 0) OVER downward)
            * (true_positive_rate + lag(true_positive_rate, 1, 0) OVER downward) / 2 AS area
    FROM ks_roc_curve
    WINDOW downward AS (PARTITION BY fold ORDER BY threshold DESC)
), folds AS (
    SELECT fold, count(*) AS samples, 100 * avg(bad_1m) AS bad_rate,
        sum(bad_1m) * sum(1 - bad_1m) AS pairs
    FROM labelled_sample
    GROUP BY fold
)
SELECT fold, samples, bad_rate, max(ks_gap) AS ks,
    first(threshold ORDER BY round(ks_gap * pairs) DESC, threshold DESC) FILTER (pairs > 0)
        AS ks_score,
    sum(area) AS auc, 2 * sum(area) - 1 AS gini
FROM folds
JOIN points USING (fold)
GROUP BY fold, samples, bad_rate
