WITH $split,
faded AS MATERIALIZED (SELECT *, pow(0.5, (max(rated_at) OVER () - rated_at) / 86400 / 180) AS weight FROM train),
$faded_terms,
scores AS (
    SELECT user_id, movie_id, round(sum(weight * term), 9) AS log_odds, 1 / (1 + exp(-log_odds)) AS probability
    FROM faded_histories JOIN faded_terms USING (history_movie_id, history_liked)
    GROUP BY user_id, movie_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY log_odds DESC, movie_id)::INT AS rank,
       movie_id, log_odds, probability
FROM scores ANTI JOIN train USING (user_id, movie_id)
WHERE probability >= 0.53
QUALIFY rank <= 10
