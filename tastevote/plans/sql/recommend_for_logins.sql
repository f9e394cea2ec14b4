WITH $split,
$logins,
profiles AS (FROM train SEMI JOIN logins USING (user_id)),
$candidates
SELECT user_id, rank, movie_id, coalesce(title, 'Movie ' || movie_id) AS title, probability,
       printf('%.2f%%', 100 * probability) AS confidence
FROM lists JOIN movies USING (movie_id)
