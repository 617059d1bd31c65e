-- The components of documents whose three-word shingles have a Jaccard similarity of 0.9 or more.
WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER next, lead(word, 2) OVER next) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
    WINDOW next AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT
    doc_id, n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
