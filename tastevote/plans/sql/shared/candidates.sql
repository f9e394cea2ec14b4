-- Needs train, and the histories to recommend for as profiles.
$votes,
candidates AS MATERIALIZED (
    SELECT *, 1 / (1 + exp(-log_odds)) AS probability
    FROM (
        SELECT p.run, p.user_id, v.movie_id,
               round(sum(ln((n_high + 0.1::DOUBLE) / (n_low + 0.1::DOUBLE))), 9) AS log_odds
        FROM profiles p JOIN votes v ON v.run = p.run AND v.history_movie_id = p.movie_id AND v.history_liked = p.liked
        GROUP BY ALL
    ) ANTI JOIN profiles USING (run, user_id, movie_id)
    WHERE probability >= 0.53
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY run, user_id ORDER BY log_odds DESC, movie_id)::INT AS rank
    FROM candidates
    QUALIFY rank <= 10
)
