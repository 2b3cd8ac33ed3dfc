WITH RECURSIVE
lowered AS (
    SELECT row_number() OVER () AS place, doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
worded AS (
    SELECT place, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           generate_series(1, greatest(len(words) - 4, least(len(words), 1))) AS starts
    FROM lowered),
shingled AS MATERIALIZED (
    SELECT place, doc_id, list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN starts]) AS shingles
    FROM worded),
members AS (SELECT place, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.place, a.doc_id, a.size, b.place, b.doc_id, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM shingled LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
