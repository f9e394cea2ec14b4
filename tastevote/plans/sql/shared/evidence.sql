-- Needs train and test. The user's own vote on the target is taken out.
$votes,
questions AS MATERIALIZED (
    SELECT run, user_id, p.movie_id, j.movie_id AS history_movie_id, j.liked AS history_liked
    FROM (SELECT DISTINCT run, user_id, movie_id FROM test) p JOIN train j USING (run, user_id)
),
evidence AS MATERIALIZED (
    SELECT run, user_id, movie_id, history_movie_id, history_liked,
           votes.n_high - coalesce(own.liked, 0) AS n_high, votes.n_low - coalesce(1 - own.liked, 0) AS n_low
    FROM questions
    JOIN votes USING (run, movie_id, history_movie_id, history_liked)
    LEFT JOIN train own USING (run, user_id, movie_id)
)
