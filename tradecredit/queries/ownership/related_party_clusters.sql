WITH RECURSIVE ids AS (
    SELECT party_id FROM parties
    UNION SELECT child_id FROM party_links
    UNION SELECT parent_id FROM party_links
), ties AS (
    SELECT child_id AS one, parent_id AS other FROM party_links
    UNION SELECT parent_id, child_id FROM party_links
    UNION
    SELECT a.customer_id, b.customer_id
    FROM customer_tax_ids a
    JOIN customer_tax_ids b ON a.tax_id = b.tax_id AND a.tax_id <> ''
), reached AS (
    SELECT party_id AS origin, party_id FROM ids WHERE party_id IS NOT NULL
    UNION
    SELECT origin, other FROM reached JOIN ties ON one = party_id WHERE other > origin
)
SELECT party_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY party_id
