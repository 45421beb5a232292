SELECT customer_id, month, group_id, multiplier, g.credit_limit AS export_limit, domestic_limit,
    export_limit + coalesce(domestic_limit, 0) AS expected_limit, o.credit_limit AS stored_limit,
    round(stored_limit - expected_limit, 4) AS difference,
    CASE WHEN stored_limit IS NULL THEN 'no_limit' WHEN abs(difference) <= 0.01 THEN 'match'
        WHEN inherited THEN 'inherited' ELSE 'feed' END AS finding
FROM market_overlay o
JOIN group_limits g USING (group_id, month)
