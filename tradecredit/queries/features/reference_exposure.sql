WITH spans AS (
    SELECT *, greatest(billing_months, 1) AS b, greatest(unbilled_months, 1) AS u,
        billing_cents * u + if(billing_only, 0, unbilled_cents * b) AS numerator
    FROM exposure_spans
)
SELECT customer_id, vintage, billing_cents / 100 / b AS mean_billing,
    unbilled_cents / 100 / u AS mean_unbilled, billing_only,
    round(0.00001 * (1000 * numerator // (b * u))::DECIMAL(30), 4)::DOUBLE AS exposure
FROM spans
