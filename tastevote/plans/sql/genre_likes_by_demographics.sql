WITH $listed,
$genres,
people AS (
    SELECT user_id, coalesce(nullif(lower(trim(gender, ' ')), ''), 'unknown') AS sex,
           coalesce(nullif(lower(trim(occupation, ' ')), ''), 'unknown') AS job
    FROM users
)
SELECT genre, coalesce(sex, 'ALL') AS gender, coalesce(job, 'ALL') AS occupation, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(liked) AS liked_share, avg(rating) AS mean_rating
FROM listed JOIN people USING (user_id) JOIN genres USING (movie_id)
GROUP BY genre, CUBE (sex, job)
