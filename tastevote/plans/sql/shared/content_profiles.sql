-- Needs train.
$embeddings,
unit_values AS (
    SELECT movie_id, generate_subscripts(vector, 1) AS i, unnest(vector) / sqrt(list_dot_product(vector, vector)) AS x
    FROM usable_embeddings
),
content_profiles AS MATERIALIZED (
    SELECT user_id, list(x ORDER BY i) AS profile
    FROM (SELECT user_id, i, sum(x) AS x FROM train JOIN unit_values USING (movie_id) WHERE liked = 1 GROUP BY ALL)
    GROUP BY user_id
    HAVING sum(x * x) > 0
)
