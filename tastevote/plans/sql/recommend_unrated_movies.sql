WITH $kept,
train AS (FROM kept),
$content_profiles,
unrated AS (FROM usable_embeddings SEMI JOIN movies USING (movie_id) ANTI JOIN kept USING (movie_id)),
angles AS (
    SELECT user_id, movie_id, round(list_cosine_similarity(profile, vector), 9) AS similarity
    FROM content_profiles JOIN unrated ON true
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, movie_id)::INT AS rank,
       movie_id, similarity
FROM angles
QUALIFY rank <= 10
