WITH $valid_events
SELECT request_id, event_id, rating, liked
FROM score_requests r
LEFT JOIN valid_events e
       ON e.user_id = r.user_id
           AND e.movie_id = r.movie_id AND arrived_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrived_at, event_id) = 1
