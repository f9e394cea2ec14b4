WITH $newcomers
SELECT user_id, movie_id, rating, rated_at, liked, title, 'model' AS source FROM train JOIN movies USING (movie_id)
UNION ALL
SELECT user_id, movie_id, rating, NULL, liked, title, 'survey' FROM profiles JOIN movies USING (movie_id)
