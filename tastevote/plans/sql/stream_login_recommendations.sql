WITH $training_lists,
$logins
SELECT request_id, status, coalesce(movie_ids, []) AS movie_ids
FROM logins
LEFT JOIN (SELECT user_id, list(movie_id ORDER BY rank) AS movie_ids FROM lists GROUP BY user_id) USING (user_id)
