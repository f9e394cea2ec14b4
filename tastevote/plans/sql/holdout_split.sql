WITH $split
SELECT user_id, movie_id, rating, liked, CASE WHEN is_test THEN 'test' ELSE 'train' END AS side FROM sides
