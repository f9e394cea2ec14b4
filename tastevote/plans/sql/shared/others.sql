-- For each requested pair and history movie, one row per other user who rated both movies.
$kept,
weighed AS MATERIALIZED (
    SELECT *, pow(0.5, (max(rated_at) OVER () - rated_at) / 86400 / 180) AS weight FROM kept
),
questions AS MATERIALIZED (
    SELECT user_id, p.movie_id, j.movie_id AS history_movie_id, j.liked AS history_liked, j.weight
    FROM (SELECT DISTINCT user_id, movie_id FROM score_requests) p JOIN weighed j USING (user_id)
),
both_rated AS MATERIALIZED (
    SELECT user_id AS other_id, m.movie_id, j.movie_id AS history_movie_id, j.liked AS other_history_liked,
           m.liked AS other_liked, m.weight AS other_weight
    FROM weighed j JOIN weighed m USING (user_id)
),
others AS (
    SELECT *, other_history_liked = history_liked AS agrees
    FROM questions JOIN both_rated USING (movie_id, history_movie_id)
    WHERE other_id != user_id
)
