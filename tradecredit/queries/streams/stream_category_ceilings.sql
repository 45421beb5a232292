SELECT (date_trunc('month', opened_date) + to_months(shift))::DATE AS month, category,
    count(*) AS order_rows, sum(amount_usd::DECIMAL(24, 2))::DOUBLE AS total_usd,
    round(0.03 * sum(amount_usd::DECIMAL(24, 2)), 2)::DOUBLE AS ceiling_usd
FROM (SELECT *, unnest([1, 2, 3]) AS shift FROM categorized_orders)
GROUP BY ALL
