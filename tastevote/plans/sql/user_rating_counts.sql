WITH $kept
SELECT r.user_id, count(*) AS n_rows, count(k.rating) AS n_movies, count(*) FILTER (liked = 1) AS n_liked,
       avg(k.rating) AS mean_rating, max(k.rated_at) AS last_rated_at, n_movies >= 20 AS supported
FROM ratings r LEFT JOIN kept k USING (line_no)
GROUP BY r.user_id
