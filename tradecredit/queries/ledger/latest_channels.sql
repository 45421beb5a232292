SELECT order_id, order_date, payer_id, payer_name, payer_channel, buyer_channel
FROM sales_channels
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date DESC NULLS LAST, payer_id DESC NULLS LAST, payer_name DESC NULLS LAST,
        payer_channel DESC NULLS LAST, buyer_channel DESC NULLS LAST
) = 1
