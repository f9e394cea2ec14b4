WITH $merged,
train AS MATERIALIZED (
    FROM (SELECT 0 AS run, user_id, movie_id, liked FROM kept UNION ALL SELECT 1, user_id, movie_id, liked FROM merged)
    QUALIFY count(*) OVER (PARTITION BY run, user_id) >= 20 AND count(*) OVER (PARTITION BY run, movie_id) >= 20
),
profiles AS (FROM train),
$candidates
SELECT user_id, movie_id, max(rank) FILTER (run = 0) AS old_rank, max(rank) FILTER (run = 1) AS new_rank
FROM lists
GROUP BY ALL
HAVING old_rank IS DISTINCT FROM new_rank
