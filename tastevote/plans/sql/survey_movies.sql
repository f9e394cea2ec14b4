WITH $split,
$popular
SELECT rank, movie_id, coalesce(title, 'Movie ' || movie_id) AS title, n_ratings
FROM popular JOIN movies USING (movie_id)
WHERE rank <= 5
