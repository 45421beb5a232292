SELECT month, customer_id, category AS top_category, sum(usd)::DOUBLE AS amount_usd, group_id
FROM trailing_sales
JOIN economic_groups USING (customer_id)
GROUP BY month, customer_id, category, group_id
QUALIFY row_number() OVER (
    PARTITION BY month, customer_id ORDER BY sum(usd) DESC, category NULLS LAST) = 1
