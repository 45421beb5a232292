WITH keys AS (
    SELECT 'sales_orders' AS table_name, order_id::VARCHAR AS key FROM sales_orders
    UNION ALL SELECT 'installments', order_id || ' ' || installment_id FROM installments
    UNION ALL SELECT 'order_due_dates', order_id::VARCHAR FROM order_due_dates
    UNION ALL SELECT 'claims', credit_note_id::VARCHAR FROM claims
    UNION ALL SELECT 'risk_snapshots', order_id || ' ' || snapshot_date FROM risk_snapshots
    UNION ALL SELECT 'sales_channels', order_id::VARCHAR FROM sales_channels
    UNION ALL SELECT 'name_aliases', customer_name FROM name_aliases
    UNION ALL SELECT 'parties', party_id::VARCHAR FROM parties
    UNION ALL SELECT 'party_links', child_id || ' ' || link_type FROM party_links
    UNION ALL SELECT 'cross_market', customer_id || ' ' || reference_month FROM cross_market
), counted AS (
    SELECT table_name, key, count(*) AS n FROM keys GROUP BY ALL
), names AS (
    SELECT unnest(['sales_orders', 'installments', 'order_due_dates', 'claims', 'risk_snapshots',
        'sales_channels', 'name_aliases', 'parties', 'party_links', 'cross_market']) AS table_name
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows, count(key) AS distinct_keys,
    count(key) FILTER (n > 1) AS duplicate_keys,
    coalesce(max(n) FILTER (key IS NOT NULL), 0) AS largest_key_rows
FROM names
LEFT JOIN counted USING (table_name)
GROUP BY table_name
