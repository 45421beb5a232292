WITH versions AS (
    SELECT 1 AS run, * FROM earlier_customer_master
    UNION ALL
    SELECT 2, * FROM customer_master
), variants AS (
    SELECT customer_id, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (run) FROM versions)
    GROUP BY ALL
)
SELECT v.customer_id,
    CASE WHEN v.run = 1 THEN 'deleted' WHEN e.customer_id IS NULL THEN 'inserted'
        WHEN variants = 2 THEN 'updated' ELSE 'unchanged'
    END AS change_type,
    v.* EXCLUDE (run, customer_id),
    e.order_id AS previous_order_id, e.customer_name AS previous_customer_name,
    e.payer_id AS previous_payer_id
FROM versions v
JOIN variants n ON n.customer_id = v.customer_id
LEFT JOIN earlier_customer_master e ON e.customer_id = v.customer_id
QUALIFY v.run = max(v.run) OVER (PARTITION BY v.customer_id)
