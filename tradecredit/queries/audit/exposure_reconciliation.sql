SELECT customer_id, vintage, billing_months, unbilled_months, billing_cents / 100 AS billing_total,
    mean_billing, mean_unbilled, unbilled_detail, exposure AS stored_exposure,
    (round(exposure * 10000)::HUGEINT - (1000 * billing_cents // billing_months + 5) // 10) / 1e4
        AS billing_gap,
    0::DOUBLE AS residual
FROM exposure_spans
JOIN reference_exposure USING (customer_id, vintage)
