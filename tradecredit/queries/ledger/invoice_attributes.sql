SELECT order_id, year(billing_date)::INTEGER AS billing_year, max(customer_name) AS customer_name,
    max(destination_country) AS destination_country, max(origin) AS origin
FROM risk_snapshots
GROUP BY ALL
