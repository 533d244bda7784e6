WITH steps AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT
        asked.vec_id AS query_id,
        other.vec_id,
        list_dot_product(asked.weights, other.weights)::BIGINT AS score
    FROM steps AS asked, steps AS other
    WHERE asked.vec_id % 20 = 0 AND asked.vec_id <> other.vec_id
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 20
