-- Needs faded: training rows with a weight.
faded_terms AS MATERIALIZED (
    SELECT run, j.movie_id AS history_movie_id, j.liked AS history_liked, m.movie_id,
           ln((sum(m.weight * m.liked) + 0.1) / (sum(m.weight * (1 - m.liked)) + 0.1)) AS term
    FROM faded j JOIN faded m USING (run, user_id)
    GROUP BY ALL
),
faded_histories AS (SELECT run, user_id, movie_id AS history_movie_id, liked AS history_liked, weight FROM faded)
