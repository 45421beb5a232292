SELECT customer_id, month, o.group_id, d.adjusted_score, d.band, o.integrated_score,
    o.integrated_band, o.credit_limit, o.credit_limit_local, o.domestic_score, o.domestic_limit,
    o.domestic_limit_local, o.domestic_id, o.market_scope,
    least(o.credit_limit, group_ceiling) AS final_limit,
    least(o.credit_limit_local,
        round(group_ceiling::DECIMAL(20, 2) * (SELECT rate FROM local_rate), 4)::DOUBLE)
        AS final_limit_local
FROM market_overlay o
JOIN credit_decisions_job d USING (customer_id, month)
LEFT JOIN group_ceilings USING (customer_id, month)
