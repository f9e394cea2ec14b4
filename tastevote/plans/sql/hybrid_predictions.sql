WITH $requests,
$served,
$content_profiles
SELECT request_id, probability, round(cosine, 9) AS similarity,
       round(1 / (1 + exp(-log_odds)) / 2 + (1 + coalesce(cosine, 0)) / 4, 9) AS hybrid
FROM (
    SELECT *, list_cosine_similarity(profile, vector) AS cosine
    FROM scored LEFT JOIN content_profiles USING (user_id) LEFT JOIN usable_embeddings USING (movie_id)
)
