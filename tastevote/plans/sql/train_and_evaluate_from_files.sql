WITH $file_dataset,
$sides,
variants AS (SELECT 1::DOUBLE AS variant),
$scored
SELECT user_id, movie_id, liked, log_odds, prediction FROM scored
