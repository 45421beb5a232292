WITH decided AS (
    SELECT month, count(*) AS n_rows, count(*) FILTER (is_last) AS last_load_rows,
        count(*) FILTER (is_last AND a.adjusted_score IS NULL) AS null_scores,
        count(*) FILTER (is_last AND tax_id IS NULL) AS null_tax_ids,
        count(f.final_limit) AS with_final_limit, count(f.domestic_id) AS with_domestic_id,
        count(f.market_scope) AS with_market_scope, max(run_date) AS decisions_updated
    FROM (SELECT *, run_date = max(run_date) OVER () AS is_last FROM added_decisions) a
    LEFT JOIN first_fed_final_limits_job f USING (customer_id, month)
    GROUP BY month
), labelled AS (
    SELECT month, count(*) AS label_rows, max(run_date) AS labels_updated
    FROM labels_lookback_refresh
    GROUP BY month
)
SELECT month, coalesce(n_rows, 0) AS n_rows, coalesce(last_load_rows, 0) AS last_load_rows,
    coalesce(null_scores, 0) AS null_scores, coalesce(null_tax_ids, 0) AS null_tax_ids,
    coalesce(with_final_limit, 0) AS with_final_limit,
    coalesce(with_domestic_id, 0) AS with_domestic_id,
    coalesce(with_market_scope, 0) AS with_market_scope, coalesce(label_rows, 0) AS label_rows,
    decisions_updated, labels_updated
FROM decided
FULL JOIN labelled USING (month)
