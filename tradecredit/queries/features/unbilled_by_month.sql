SELECT customer_id, approval_month, count(*) AS order_rows,
    coalesce(sum(round(amount_usd * 100)::HUGEINT), 0) / 100 AS unbilled_usd
FROM unbilled_orders
GROUP BY ALL
