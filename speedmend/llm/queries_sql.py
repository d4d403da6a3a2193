"""DuckDB SQL equivalents of selected queries in the `queries` module."""

NEAREST_BY_COSINE = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
        AND list_bool_or([value != 0 FOR value IN embedding])
)
SELECT query.vec_id AS query_id, other.vec_id, list_cosine_similarity(query.vector, other.vector) AS score,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id))::INT AS rank
FROM usable query JOIN usable other ON query.vec_id != other.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
"""
