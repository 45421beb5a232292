-- Each categorized order under every month that it precedes by at most two years.
SELECT month, o.*, amount_usd::DECIMAL(24, 2) AS usd,
    date_diff('month', opened_date, month) AS months_before
FROM category_months
JOIN categorized_orders o ON opened_date >= month - INTERVAL 24 MONTH AND opened_date < month
