WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
), compared AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other, a.vector, b.vector AS other_vector
    FROM usable a
    JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id AND len(a.vector) = len(b.vector)
), links AS (
    SELECT vec_id, other FROM compared WHERE list_cosine_similarity(vector, other_vector) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, vec_id = component_id AS kept
FROM reached r
GROUP BY vec_id
