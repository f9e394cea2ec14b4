WITH $valid_events
SELECT user_id, movie_id, rating, rated_at, liked, event_id, count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM valid_events
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1
