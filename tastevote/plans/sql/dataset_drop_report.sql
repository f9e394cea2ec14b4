WITH $dataset,
fates AS (
    SELECT *,
           CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'invalid_rating'
                WHEN line_no NOT IN (SELECT line_no FROM kept) THEN 'superseded'
                WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
                WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
                WHEN user_id IN (SELECT user_id FROM listed GROUP BY user_id HAVING count(*) < 20) THEN 'sparse_user'
                WHEN line_no NOT IN (SELECT line_no FROM dataset) THEN 'sparse_movie'
                ELSE 'kept' END AS outcome
    FROM ratings
)
SELECT outcome, count(line_no) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM (
    SELECT unnest([
        'invalid_rating', 'superseded', 'unknown_user', 'unknown_movie', 'sparse_user', 'sparse_movie', 'kept'
    ]) AS outcome
)
LEFT JOIN fates USING (outcome)
GROUP BY outcome
