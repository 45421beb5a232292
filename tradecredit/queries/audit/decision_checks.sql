SELECT month, count(*) AS n_rows, count(DISTINCT group_id) AS n_groups,
    count(*) - count(DISTINCT customer_id) AS duplicate_keys, max(z.n_rows) AS feature_rows,
    max(z.zero_exposures) AS zero_exposures, count(*) - count(adjusted_score) AS null_scores,
    count(*) - count(tax_id) AS null_tax_ids, count(*) FILTER (band = '1-LOW') AS n_low,
    count(*) FILTER (band = '2-MEDIUM') AS n_medium, count(*) FILTER (band = '3-HIGH') AS n_high
FROM credit_decisions_job
LEFT JOIN zero_exposures z ON vintage = month - INTERVAL 1 MONTH
GROUP BY month
