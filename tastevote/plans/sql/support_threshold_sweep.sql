WITH $listed,
counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS by_user, count(*) OVER (PARTITION BY movie_id) AS by_movie
    FROM listed
),
thresholds AS (
    SELECT min_user, unnest([1, 5, 10, 20, 50]) AS min_movie FROM (SELECT unnest([1, 5, 10, 20, 50]) AS min_user)
)
SELECT min_user, min_movie,
       count(user_id) AS n_rows,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       n_rows / nullif(n_users * n_movies, 0) AS density
FROM thresholds LEFT JOIN counted ON by_user >= min_user AND by_movie >= min_movie
GROUP BY min_user, min_movie
