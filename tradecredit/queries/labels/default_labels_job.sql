SELECT o.*
FROM severity_profile p
JOIN horizon_outcomes o ON o.customer_id = p.customer_id AND o.month = p.vintage + INTERVAL 1 MONTH
