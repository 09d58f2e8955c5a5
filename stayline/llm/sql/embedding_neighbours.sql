-- The ten nearest other vectors of each vector whose id is divisible by 100, by brute force.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), pairs AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_distance(asking.vector, offered.vector) AS score
    FROM usable AS asking JOIN usable AS offered
        ON asking.vec_id <> offered.vec_id AND len(asking.vector) = len(offered.vector)
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INTEGER AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 10
