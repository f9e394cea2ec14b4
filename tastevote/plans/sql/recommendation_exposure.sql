WITH $training_lists
SELECT movie_id, n_raters, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, avg(rank) AS mean_rank
FROM (SELECT movie_id, count(*) AS n_raters FROM train GROUP BY movie_id) LEFT JOIN lists USING (movie_id)
GROUP BY ALL
