WITH $training_lists
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY log_odds DESC, user_id)::INT AS rank,
       user_id, log_odds,
       probability, count(*) OVER (PARTITION BY movie_id) AS n_candidates
FROM candidates
QUALIFY rank <= 100
