WITH versions AS (
    SELECT 1 AS run, * FROM earlier_installment_ledger
    UNION ALL
    SELECT 2, * FROM installment_ledger
), variants AS (
    SELECT order_id, pay_rank, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (run) FROM versions)
    GROUP BY ALL
)
SELECT v.order_id, v.pay_rank,
    CASE WHEN v.run = 1 THEN 'deleted' WHEN e.order_id IS NULL THEN 'inserted'
        WHEN variants = 2 THEN 'updated' ELSE 'unchanged'
    END AS change_type,
    v.* EXCLUDE (run, order_id, pay_rank),
    e.customer_id AS previous_customer_id, e.amount_usd AS previous_amount_usd
FROM versions v
JOIN variants n ON n.order_id = v.order_id AND n.pay_rank = v.pay_rank
LEFT JOIN earlier_installment_ledger e ON e.order_id = v.order_id AND e.pay_rank = v.pay_rank
QUALIFY v.run = max(v.run) OVER (PARTITION BY v.order_id, v.pay_rank)
