WITH $embeddings,
angles AS (
    SELECT a.movie_id,
           b.movie_id AS similar_movie_id,
           round(list_cosine_similarity(a.vector, b.vector), 9) AS similarity
    FROM usable_embeddings a JOIN usable_embeddings b ON a.movie_id != b.movie_id
)
SELECT movie_id, rank::INT AS rank, similar_movie_id, similarity
FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS rank
    FROM angles
)
WHERE rank <= 10
