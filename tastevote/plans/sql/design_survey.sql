WITH RECURSIVE $split,
$popular,
histories AS MATERIALIZED (SELECT user_id, list(movie_id) AS seen FROM train GROUP BY user_id),
greedy(picks) AS (
    SELECT []::BIGINT[]
    UNION ALL
    SELECT list_append(picks, movie_id)
    FROM (
        SELECT picks, movie_id, count(*) AS n, count(*) FILTER (NOT list_has_any(seen, picks)) AS gain
        FROM greedy JOIN train ON len(picks) < 5 AND NOT list_contains(picks, movie_id) JOIN histories USING (user_id)
        GROUP BY picks, movie_id
    )
    QUALIFY row_number() OVER (ORDER BY gain DESC, n DESC, movie_id) = 1
),
turns AS (
    SELECT 'coverage' AS strategy, len(picks)::INT AS rank, picks[-1] AS movie_id FROM greedy WHERE len(picks) > 0
    UNION ALL
    SELECT 'most_rated', rank, movie_id FROM popular WHERE rank <= 5
),
gains AS (
    SELECT strategy, rank, count(*) AS n
    FROM (SELECT strategy, min(rank) AS rank FROM turns JOIN train USING (movie_id) GROUP BY strategy, user_id)
    GROUP BY ALL
)
SELECT strategy, rank, movie_id, coalesce(title, 'Movie ' || movie_id) AS title, n_ratings, coalesce(n, 0) AS n_new,
       sum(n) OVER (PARTITION BY strategy ORDER BY rank) / (SELECT count(*) FROM histories) AS coverage
FROM turns
LEFT JOIN gains USING (strategy, rank)
JOIN (SELECT movie_id, n_ratings FROM popular) USING (movie_id)
JOIN movies USING (movie_id)
