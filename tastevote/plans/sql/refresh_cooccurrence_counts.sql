WITH $merged,
train AS (SELECT 0 AS run, user_id, movie_id, liked FROM kept UNION ALL SELECT 1, user_id, movie_id, liked FROM merged),
$votes
SELECT history_movie_id, history_liked, movie_id,
       sum((1 - run) * n_high)::BIGINT AS old_high, sum((1 - run) * n_low)::BIGINT AS old_low,
       sum(run * n_high)::BIGINT AS new_high, sum(run * n_low)::BIGINT AS new_low
FROM votes
GROUP BY ALL
HAVING old_high != new_high OR old_low != new_low
