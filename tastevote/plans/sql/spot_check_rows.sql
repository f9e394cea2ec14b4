WITH $split,
variants AS (SELECT 1::DOUBLE AS variant),
$scored
SELECT user_id, movie_id, rating, liked, probability, prediction
FROM scored
ORDER BY md5('sample:42:' || user_id || ':' || movie_id)
LIMIT 300
