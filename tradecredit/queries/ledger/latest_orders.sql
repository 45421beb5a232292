SELECT o.order_id, customer_id, customer_name, order_type, o.payment_method_id, currency, amount,
    opened_date, invoice_date, arrival_date,
    (SELECT max(d.due_date) FROM order_due_dates d WHERE d.order_id = o.order_id) AS due_date,
    CASE WHEN customer_name = payer_name THEN 1 ELSE 0 END AS same_name,
    CASE WHEN upper(risk_text) IN ('HIGH RISK', 'MODERATE SECURED') THEN 'CREDIT'
        WHEN upper(risk_text) IN ('MODERATE UNSECURED', 'CASH NO RISK') THEN 'PERFORMANCE'
    END AS risk_type
FROM current_orders o
LEFT JOIN payment_methods m ON m.payment_method_id = o.payment_method_id
