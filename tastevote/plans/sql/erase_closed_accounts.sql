WITH $kept,
train AS (SELECT 0 AS run, * FROM kept SEMI JOIN users USING (user_id)),
$votes,
remains AS (SELECT movie_id, count(*) AS n_cells, sum(n_high) AS n_high, sum(n_low) AS n_low FROM votes GROUP BY ALL)
SELECT movie_id, count(*) - count(users.user_id) AS n_erased, count(users.user_id) AS n_ratings,
       coalesce(n_cells, 0) AS n_cells, coalesce(n_high, 0)::BIGINT AS n_high, coalesce(n_low, 0)::BIGINT AS n_low
FROM kept LEFT JOIN users ON users.user_id = kept.user_id LEFT JOIN remains USING (movie_id)
GROUP BY ALL
