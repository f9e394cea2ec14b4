WITH $file_movies
SELECT * EXCLUDE (line_id) FROM file_movies
