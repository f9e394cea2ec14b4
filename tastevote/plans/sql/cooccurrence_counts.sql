WITH $requests,
$votes
SELECT * EXCLUDE (run), ln((n_high + 0.1::DOUBLE) / (n_low + 0.1::DOUBLE)) AS weight FROM votes
