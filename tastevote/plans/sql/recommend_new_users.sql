WITH $newcomers,
$candidates
SELECT user_id, rank, movie_id, coalesce(title, 'Movie ' || movie_id) AS title, probability
FROM lists JOIN movies USING (movie_id)
