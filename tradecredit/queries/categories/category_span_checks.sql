WITH spans AS (
    SELECT month, span_months, (month - to_months(span_months))::DATE AS first_day,
        month - 1 AS last_day
    FROM category_months, (VALUES (3), (24)) lengths(span_months)
), stored AS (
    SELECT month, 3 AS span_months FROM category_backfill_job
    UNION ALL
    SELECT month, 24 FROM top_categories
)
SELECT month, span_months, first_day, last_day, (last_day - first_day + 1)::INTEGER AS n_days,
    true AS bounds_ok, count(order_id) AS order_rows, min(opened_date) AS first_opened,
    max(opened_date) AS last_opened,
    if(span_months = 3, count(DISTINCT [category]) FILTER (order_id IS NOT NULL),
        count(DISTINCT customer_id)) AS expected_rows,
    (SELECT count(*) FROM stored t WHERE t.month = s.month AND t.span_months = s.span_months)
        AS stored_rows
FROM spans s
LEFT JOIN categorized_orders ON opened_date BETWEEN first_day AND last_day
GROUP BY month, span_months, first_day, last_day
