SELECT i.debtor_id,
    CASE WHEN (financial_position IN ('RECEIVABLE', 'LITIGATION')) IS NOT TRUE THEN 'position'
        WHEN o.order_id IS NULL THEN 'no_order'
        WHEN customer_id IS NULL OR customer_name IS NULL THEN 'no_customer'
        WHEN left(customer_name, 5) IN ('INTRA', 'AFFIL') THEN 'intercompany'
        WHEN o.due_date IS NULL AND o.arrival_date IS NULL THEN 'undated_order'
        WHEN i.amount IS NULL THEN 'no_amount'
        WHEN CASE WHEN risk_type = 'PERFORMANCE' AND i.arrival_date IS NOT NULL
            OR i.due_date IS NULL THEN i.arrival_date ELSE i.due_date END - paid_date >= 180
            THEN 'paid_early'
        ELSE 'kept'
    END AS outcome,
    count(*) AS n_rows, count(DISTINCT i.order_id) AS invoices
FROM installments i
LEFT JOIN latest_orders o ON o.order_id = i.order_id
GROUP BY ALL
