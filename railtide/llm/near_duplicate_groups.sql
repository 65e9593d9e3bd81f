WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM numbered
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(other) AS component_id
FROM reachable r
GROUP BY doc_id
