SELECT order_id, customer_id, order_status, payment_method_id, currency, amount, opened_date,
    invoice_date, make_timestamp(epoch_us(o.loaded_at)) AS loaded_at, versions
FROM current_orders o
