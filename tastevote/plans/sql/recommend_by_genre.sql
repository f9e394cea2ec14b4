WITH $training_lists,
$genres
SELECT user_id, genre, row_number() OVER (PARTITION BY user_id, genre ORDER BY log_odds DESC, movie_id)::INT AS rank,
       movie_id, log_odds, probability
FROM candidates JOIN genres USING (movie_id)
QUALIFY rank <= 3
