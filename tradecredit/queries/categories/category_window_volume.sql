SELECT m.month, (m.month - INTERVAL 3 MONTH)::DATE AS first_day, m.month - 1 AS last_day,
    (m.month - (m.month - INTERVAL 3 MONTH)::DATE)::INTEGER AS n_days,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT category) AS category_count, coalesce(sum(usd), 0)::DOUBLE AS total_usd,
    count(order_id) FILTER (starts_with(category, '[UNMAPPED]')) AS unmapped_rows,
    count(order_id) FILTER (category IS NULL) AS untyped_rows,
    count(order_id) FILTER (fx_missing) AS fx_missing_rows
FROM category_months m
LEFT JOIN trailing_sales s ON s.month = m.month AND months_before <= 3
GROUP BY m.month
