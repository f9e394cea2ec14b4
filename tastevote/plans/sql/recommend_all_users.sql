WITH $training_lists
SELECT user_id, rank, movie_id, coalesce(title, 'Movie ' || movie_id) AS title, log_odds, probability
FROM lists JOIN movies USING (movie_id)
