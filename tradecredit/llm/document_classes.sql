WITH RECURSIVE docs AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents
), neighbours AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next FROM docs
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next) AS shingle
    FROM neighbours
    WHERE next IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlapping AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a
    JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT o.doc_id, other
    FROM overlapping o
    JOIN sizes a ON a.doc_id = o.doc_id
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reached
JOIN sizes USING (doc_id)
GROUP BY doc_id, n
