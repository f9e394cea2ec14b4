WITH $split,
$served,
$content_profiles,
blends AS (
    SELECT *, list_cosine_similarity(profile, vector) AS cosine, unnest([0, 0.25, 0.5, 0.75, 1])::DOUBLE AS part
    FROM scored LEFT JOIN content_profiles USING (user_id) LEFT JOIN usable_embeddings USING (movie_id)
),
hybrids AS (
    SELECT *, round((1 - part) / (1 + exp(-log_odds)) + part * (1 + coalesce(cosine, 0)) / 2, 9) AS hybrid FROM blends
),
judged AS (SELECT part, liked, n_evidence, hybrid AS log_odds, (hybrid >= 0.5)::INT AS prediction FROM hybrids),
$metrics
SELECT part AS content_share, n_test, accuracy, "precision", recall, f1, auc FROM metrics
