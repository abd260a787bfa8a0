WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
      AND list_bool_or([part <> 0 FOR part IN embedding])
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON one = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reach
GROUP BY vec_id
