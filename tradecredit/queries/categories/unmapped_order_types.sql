SELECT order_type, count(*) AS n_rows, sum(amount_usd::DECIMAL(24, 2))::DOUBLE AS total_usd
FROM categorized_orders
WHERE starts_with(category, '[UNMAPPED]')
GROUP BY ALL
