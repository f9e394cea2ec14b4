WITH $file_movies,
changed AS (FROM latest_file_movies EXCEPT FROM movies)
SELECT *, CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'updated' ELSE 'inserted' END AS change_type
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM movies ANTI JOIN changed USING (movie_id)
