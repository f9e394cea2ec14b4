WITH $split,
$served,
sampled AS (SELECT user_id FROM test GROUP BY user_id ORDER BY md5('42:' || user_id) LIMIT 5)
SELECT user_id, movie_id, rating, liked, probability, prediction FROM scored SEMI JOIN sampled USING (user_id)
