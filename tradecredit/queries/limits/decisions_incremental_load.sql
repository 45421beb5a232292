SELECT customer_id, month, a.run_date, a.group_id, a.adjusted_score, a.band,
    a.credit_limit AS export_limit, d.integrated_score, d.integrated_band, d.credit_limit,
    d.credit_limit_local, d.domestic_score, d.domestic_limit, d.domestic_limit_local, d.domestic_id,
    d.market_scope, d.final_limit, d.final_limit_local, f.final_limit AS first_final_limit,
    f.domestic_id AS first_domestic_id
FROM carried_final_limits_job d
JOIN added_decisions a USING (customer_id, month)
LEFT JOIN first_fed_final_limits_job f USING (customer_id, month)
