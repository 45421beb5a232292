WITH RECURSIVE links AS (
    SELECT * FROM party_links WHERE link_type = 4 AND child_id IS NOT NULL AND parent_id IS NOT NULL
), nodes AS (
    SELECT party_id, (SELECT max(l.parent_id) FROM links l WHERE child_id = party_id) AS parent_id
    FROM (
        SELECT party_id FROM parties
        UNION SELECT child_id FROM links
        UNION SELECT parent_id FROM links)
), walks AS (
    SELECT party_id, [party_id] AS path, parent_id AS next FROM nodes
    UNION ALL
    SELECT w.party_id, list_append(path, next), n.parent_id
    FROM walks w
    JOIN nodes n ON n.party_id = next
    WHERE NOT list_contains(path, next)
), ends AS (
    SELECT *, if(next IS NULL, path[-1], list_min(path[list_position(path, next):])) AS root_id
    FROM walks
    WHERE next IS NULL OR list_contains(path, next)
)
SELECT party_id, parent_id, root_id, (list_position(path, root_id) - 1)::INTEGER AS hops,
    next IS NOT NULL AS reaches_ring, count(*) OVER (PARTITION BY root_id) AS members
FROM ends
JOIN nodes USING (party_id)
