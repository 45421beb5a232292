WITH ranked AS (
    SELECT i.order_id,
        row_number() OVER (
            PARTITION BY i.order_id
            ORDER BY i.paid_date, i.installment_id, i.debtor_id, i.billing_date, i.due_date,
                i.arrival_date, i.amount, i.currency, i.financial_position, i.customer_country,
                i.destination_country, i.loaded_at
        )::INTEGER AS pay_rank,
        i.installment_id, o.customer_id, o.customer_name, o.opened_date, o.risk_type,
        i.billing_date, i.due_date, i.paid_date,
        CASE WHEN o.risk_type = 'PERFORMANCE' AND i.arrival_date IS NOT NULL OR i.due_date IS NULL
            THEN i.arrival_date ELSE i.due_date END AS baseline_date,
        i.destination_country, i.currency, i.amount
    FROM installments i
    JOIN latest_orders o ON o.order_id = i.order_id
    WHERE i.financial_position IN ('RECEIVABLE', 'LITIGATION') AND o.customer_id IS NOT NULL
        AND (o.due_date IS NOT NULL OR o.arrival_date IS NOT NULL)
        AND left(o.customer_name, 5) NOT IN ('INTRA', 'AFFIL')
)
SELECT r.*, coalesce(v.usd, r.amount)::DOUBLE AS amount_usd
FROM ranked r
LEFT JOIN usd_values v
    ON v.basis = 'daily' AND v.currency = r.currency AND v.amount = r.amount
    AND v.day IS NOT DISTINCT FROM r.billing_date
WHERE r.amount IS NOT NULL AND (baseline_date - paid_date >= 180) IS NOT TRUE
