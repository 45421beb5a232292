WITH counted AS (
    SELECT *, count(order_id) OVER (PARTITION BY order_id) AS installment_count
    FROM installments
    WHERE financial_position IN ('RECEIVABLE', 'LITIGATION')
), claimed AS (
    SELECT order_id, sum(credit_total) AS credit, sum(net_loss) AS loss FROM net_claims GROUP BY ALL
)
SELECT i.order_id, i.installment_id, o.customer_id, i.billing_date, i.amount, i.currency,
    installment_count, credit / installment_count AS credit_share,
    loss / installment_count AS loss_share
FROM counted i
LEFT JOIN latest_orders o ON o.order_id = i.order_id
LEFT JOIN claimed c ON c.order_id = i.order_id
