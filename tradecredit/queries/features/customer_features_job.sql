WITH names AS (
    SELECT customer_id, arg_max(customer_name, order_id) AS customer_name
    FROM installment_ledger
    GROUP BY ALL
)
SELECT customer_id, vintage, customer_name, country, total_amount, overdue_amount, overdue_pct,
    any_overdue, months_billed, months_defaulted, share_10, share_20, share_30, share_50, score,
    history_weight, transacted, exposure,
    coalesce(round(exposure::DECIMAL(20, 4) * (SELECT rate FROM local_rate), 2), 0)::DOUBLE
        AS exposure_local,
    payment_term, group_id
FROM severity_profile
JOIN risk_scores USING (customer_id, vintage)
JOIN reference_exposure USING (customer_id, vintage)
JOIN payment_terms USING (customer_id, vintage)
JOIN economic_groups USING (customer_id)
JOIN customer_profiles USING (customer_id)
JOIN names USING (customer_id)
