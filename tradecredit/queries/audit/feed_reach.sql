SELECT count(*) AS decisions, count(DISTINCT customer_id) AS customers, min(month) AS first_month,
    max(month) AS last_month
FROM credit_decisions_job d
SEMI JOIN cross_market x ON x.customer_id = d.customer_id AND x.reference_month = d.month
