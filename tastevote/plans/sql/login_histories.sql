WITH $split,
$logins
SELECT user_id, movie_id, coalesce(title, 'Movie ' || movie_id) AS title, rating, liked
FROM train JOIN movies USING (movie_id) SEMI JOIN logins USING (user_id)
