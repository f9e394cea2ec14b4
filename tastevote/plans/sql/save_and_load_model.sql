WITH $split
SELECT user_id, movie_id, rating, rated_at, liked, title FROM train JOIN movies USING (movie_id)
