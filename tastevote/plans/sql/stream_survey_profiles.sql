WITH $answers,
attempts AS (
    SELECT user_id, count(*) - count(*) FILTER (number = 0 OR number BETWEEN 1 AND 5) AS n_rejected
    FROM answers
    GROUP BY user_id
)
SELECT user_id, n_rejected, count(*) FILTER (rating = 0) AS n_unseen,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (rating >= 4), []) AS liked_movies,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (rating > 0 AND rating < 4), []) AS disliked_movies,
       count(rating) >= 5 AS complete
FROM attempts LEFT JOIN settled USING (user_id)
GROUP BY user_id, n_rejected
