WITH $dataset
SELECT * EXCLUDE (line_no) FROM dataset JOIN users USING (user_id) JOIN movies USING (movie_id)
