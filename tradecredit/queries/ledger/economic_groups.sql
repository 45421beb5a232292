WITH grouped AS (
    SELECT customer_id, coalesce(max(parent_id), customer_id) AS group_id
    FROM (SELECT DISTINCT customer_id FROM sales_orders WHERE customer_id IS NOT NULL)
    LEFT JOIN party_links ON child_id = customer_id AND link_type = 4
    GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS members FROM grouped
