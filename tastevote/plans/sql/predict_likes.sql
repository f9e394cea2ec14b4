WITH $requests,
$served
SELECT request_id, user_id, movie_id, n_evidence, log_odds, probability, prediction FROM scored
