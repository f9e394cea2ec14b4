WITH $kept
SELECT movie_id,
       coalesce(any_value(title), 'Movie ' || movie_id) AS title,
       count(line_no) AS n_rows,
       count(liked) AS n_raters,
       count(*) FILTER (liked = 1) AS n_liked, avg(rating) AS mean_rating, n_raters >= 20 AS supported
FROM (SELECT line_no, r.movie_id, k.rating, liked FROM ratings r LEFT JOIN kept k USING (line_no))
FULL JOIN movies USING (movie_id)
GROUP BY movie_id
