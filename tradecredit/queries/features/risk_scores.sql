WITH scored AS (
    SELECT customer_id, vintage,
        round(0.0001 * (
            share_10::DECIMAL(5, 2) * coalesce(median_10, 0)::DECIMAL(20, 2)
            + share_20::DECIMAL(5, 2) * coalesce(median_20, 0)::DECIMAL(20, 2)
            + share_30::DECIMAL(5, 2) * coalesce(median_30, 0)::DECIMAL(20, 2)
            + share_50::DECIMAL(5, 2) * coalesce(median_50, 0)::DECIMAL(20, 2)), 6) AS own,
        least(1, months_billed / 3)::DECIMAL(5, 4) AS weight,
        round(weight * own + (1 - weight) * coalesce(portfolio_score, 0.30)::DECIMAL(20, 4), 6)
            AS blended
    FROM severity_profile
    LEFT JOIN portfolio_benchmark USING (vintage)
)
SELECT customer_id, (vintage + INTERVAL 1 MONTH)::DATE AS month, vintage, own::DOUBLE AS score,
    weight::DOUBLE AS history_weight, blended::DOUBLE AS adjusted_score,
    CASE WHEN blended <= 0.02 THEN '1-LOW' WHEN blended <= 0.30 THEN '2-MEDIUM' ELSE '3-HIGH'
    END AS band
FROM scored
