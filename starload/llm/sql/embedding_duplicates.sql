WITH RECURSIVE
vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE vec_id IS NOT NULL
      AND list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x <> 0 FOR x IN vector])),
links AS MATERIALIZED (
    SELECT a.place, a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.place <> b.place
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98),
reached AS (
    SELECT vec_id, vec_id AS other FROM vectors
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors
LEFT JOIN (SELECT place, count(*) AS n_links FROM links GROUP BY place) USING (place)
LEFT JOIN (SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id) USING (vec_id)
