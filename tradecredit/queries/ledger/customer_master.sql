WITH last_installments AS (
    SELECT o.customer_id, i.order_id, i.billing_date, o.customer_name, i.customer_country,
        i.destination_country
    FROM installments i
    JOIN latest_orders o ON o.order_id = i.order_id
    WHERE i.financial_position IN ('RECEIVABLE', 'LITIGATION') AND o.customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY o.customer_id
        ORDER BY i.billing_date DESC NULLS LAST, i.order_id DESC,
            i.customer_country DESC NULLS LAST, i.destination_country DESC NULLS LAST
    ) = 1
)
SELECT customer_id, order_id, billing_date, customer_name, clean_name, customer_country,
    destination_country, coalesce(c.payer_id, customer_id) AS payer_id,
    CASE WHEN c.payer_channel <> 'TBD' THEN c.payer_channel ELSE 'MISSING' END AS payer_channel,
    CASE WHEN c.buyer_channel <> 'TBD' THEN c.buyer_channel ELSE 'MISSING' END AS buyer_channel
FROM last_installments
LEFT JOIN name_alias_import USING (customer_name)
LEFT JOIN latest_channels c USING (order_id)
