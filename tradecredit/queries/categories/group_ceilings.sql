SELECT t.month, customer_id, group_id, top_category, ceiling_usd AS own_ceiling,
    max(ceiling_usd) OVER (PARTITION BY group_id, t.month) AS group_ceiling
FROM top_categories t
LEFT JOIN category_backfill_job c ON c.month = t.month AND c.category = t.top_category
