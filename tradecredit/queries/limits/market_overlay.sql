WITH feed AS (
    SELECT customer_id, reference_month AS month, domestic_id, integrated_band,
        if(isnan(integrated_score), NULL, integrated_score) AS integrated_score,
        if(isnan(credit_limit), NULL, credit_limit) AS credit_limit,
        if(isnan(credit_limit_local), NULL, credit_limit_local) AS credit_limit_local,
        if(isnan(domestic_score), NULL, domestic_score) AS domestic_score,
        if(isnan(domestic_limit), NULL, domestic_limit) AS domestic_limit,
        if(isnan(domestic_limit_local), NULL, domestic_limit_local) AS domestic_limit_local
    FROM cross_market
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, reference_month ORDER BY domestic_id DESC) = 1
), matched AS (
    SELECT customer_id, month, group_id, f.integrated_score, f.integrated_band,
        round(f.credit_limit::VARCHAR::DECIMAL(38, 15), 4)::DOUBLE AS credit_limit,
        round(f.credit_limit_local::VARCHAR::DECIMAL(38, 15), 4)::DOUBLE AS credit_limit_local,
        f.domestic_score, f.domestic_limit, f.domestic_limit_local, f.domestic_id
    FROM credit_decisions_job d
    JOIN feed f USING (customer_id, month)
    UNION ALL
    SELECT customer_id, month, group_id, integrated_score, integrated_band, credit_limit,
        credit_limit_local, NULL, NULL, NULL,
        (SELECT max(x.domestic_id) FROM cross_market x WHERE x.customer_id = d.customer_id)
    FROM credit_decisions_job d
    ANTI JOIN feed USING (customer_id, month)
), overlaid_groups AS (
    SELECT group_id, month, max(credit_limit) AS highest, max(credit_limit_local) AS highest_local
    FROM matched
    WHERE domestic_limit IS NOT NULL
    GROUP BY ALL
), flagged AS (
    SELECT *, g.month IS NOT NULL AND domestic_limit IS NULL AS inherited
    FROM matched
    LEFT JOIN overlaid_groups g USING (group_id, month)
)
SELECT customer_id, month, group_id, integrated_score, integrated_band,
    if(inherited, highest, f.credit_limit) AS credit_limit,
    if(inherited, highest_local, f.credit_limit_local) AS credit_limit_local,
    domestic_score, domestic_limit, domestic_limit_local, domestic_id,
    CASE WHEN domestic_id IS NOT NULL THEN 'SHARED' END AS market_scope, inherited
FROM flagged f
