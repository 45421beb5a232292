SELECT order_id, customer_id, opened_date, invoice_date, order_type,
    CASE WHEN order_type IN ('WHEAT', 'MAIZE', 'BARLEY', 'OATS', 'RYE') THEN 'GRAIN'
        WHEN order_type IN ('BRAN', 'HUSKS', 'STRAW', 'MOLASSES') THEN 'BYPRODUCTS'
        WHEN order_type IN ('RICE', 'SUGAR', 'OIL', 'COTTON', 'CANNED', 'SEED', 'SAMPLE', 'RESALE')
            THEN order_type
        ELSE '[UNMAPPED] ' || order_type
    END AS category,
    o.currency, o.amount, coalesce(v.usd, o.amount)::DOUBLE AS amount_usd,
    coalesce(v.fx_missing, false) AS fx_missing
FROM sales_orders o
LEFT JOIN usd_values v
    ON v.basis = 'quote' AND v.currency = o.currency AND v.day = o.invoice_date
    AND v.amount = o.amount
WHERE order_id IS NOT NULL AND opened_date IS NOT NULL AND invoice_date IS NOT NULL AND o.amount > 0
    AND left(customer_name, 5) NOT IN ('INTRA', 'AFFIL')
