usable_embeddings AS MATERIALIZED (
    SELECT movie_id, embedding::DOUBLE[] AS vector
    FROM movie_content
    WHERE len(embedding) = 32
        AND len([x FOR x IN embedding IF isfinite(x)]) = 32 AND len([x FOR x IN embedding IF x != 0]) > 0
)
