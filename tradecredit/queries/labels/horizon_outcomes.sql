-- The labels of every customer in every month, scored or not.
WITH horizons AS (
    SELECT c.customer_id, (vintage + INTERVAL 1 MONTH)::DATE AS month, h,
        coalesce(sum(round(r.billed * 100)::HUGEINT), 0) AS b,
        coalesce(sum(round(r.overdue * 100)::HUGEINT), 0) AS o
    FROM (
        SELECT customer_id, vintage, unnest([1, 3, 6, 9, 12]) AS h
        FROM (
            SELECT customer_id, unnest(generate_series(
                date_trunc('month', min(opened_date)), $as_of, INTERVAL 1 MONTH)) AS vintage
            FROM sales_orders
            GROUP BY customer_id)
    ) c
    LEFT JOIN realized_overdue r
        ON r.customer_id = c.customer_id
        AND order_month > vintage AND order_month <= vintage + to_months(h)
    GROUP BY ALL
), listed AS (
    SELECT customer_id, month, list(if(b = 0, NULL, (10 * o > b)::INTEGER) ORDER BY h) AS bad,
        list(b / 100 ORDER BY h) AS billed, list(o / 100 ORDER BY h) AS overdue,
        list(((100000 * o // nullif(b, 0) + 5) // 10) / 1e4 ORDER BY h) AS ratio
    FROM horizons
    GROUP BY ALL
)
SELECT customer_id, month,
    bad[1] AS bad_1m, bad[2] AS bad_3m, bad[3] AS bad_6m, bad[4] AS bad_9m, bad[5] AS bad_12m,
    billed[1] AS billed_1m, overdue[1] AS overdue_1m, ratio[1] AS overdue_ratio_1m,
    billed[2] AS billed_3m, overdue[2] AS overdue_3m, ratio[2] AS overdue_ratio_3m,
    billed[3] AS billed_6m, overdue[3] AS overdue_6m, ratio[3] AS overdue_ratio_6m,
    billed[5] AS billed_12m, overdue[5] AS overdue_12m, ratio[5] AS overdue_ratio_12m
FROM listed
