SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
FROM sales_orders
WHERE order_id IS NOT NULL AND confirmed_date >= DATE '2019-07-01'
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY invoice_date DESC NULLS LAST, loaded_at DESC, customer_id DESC NULLS LAST,
        customer_name DESC NULLS LAST, payer_name DESC NULLS LAST,
        destination_country DESC NULLS LAST, order_type DESC NULLS LAST,
        order_status DESC NULLS LAST, payment_method_id DESC NULLS LAST, currency DESC NULLS LAST,
        amount DESC NULLS LAST, opened_date DESC NULLS LAST, confirmed_date DESC NULLS LAST,
        approved_date DESC NULLS LAST, arrival_date DESC NULLS LAST,
        last_payment_date DESC NULLS LAST
) = 1
