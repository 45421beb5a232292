SELECT customer_id, month, tax_id, customer_name, country, adjusted_score, band,
    adjusted_score AS integrated_score, band AS integrated_band, credit_limit, credit_limit_local,
    NULL::DOUBLE AS domestic_score, NULL::DOUBLE AS domestic_limit,
    NULL::DOUBLE AS domestic_limit_local, NULL::DOUBLE AS final_limit,
    NULL::DOUBLE AS final_limit_local, NULL::BIGINT AS domestic_id, NULL::VARCHAR AS market_scope,
    group_id
FROM risk_scores
JOIN customer_features_job USING (customer_id, vintage)
JOIN group_limits USING (group_id, month)
LEFT JOIN customer_tax_ids USING (customer_id)
