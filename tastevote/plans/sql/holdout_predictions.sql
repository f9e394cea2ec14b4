WITH $split,
$served
SELECT user_id, movie_id, liked, n_evidence, log_odds, probability, prediction FROM scored
