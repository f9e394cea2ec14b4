WITH $kept,
$valid_events,
pairs AS (
    SELECT user_id, movie_id, NULL::BIGINT AS event_id FROM kept
    UNION ALL
    SELECT user_id, movie_id, min(event_id) FROM valid_events ANTI JOIN kept USING (user_id, movie_id) GROUP BY ALL
),
ends AS (SELECT unnest(['user', 'movie']) AS kind, unnest([user_id, movie_id]) AS entity_id, event_id FROM pairs)
SELECT kind, entity_id,
       count(*) FILTER (event_id IS NULL) OVER entity AS n_stored,
       count(*) OVER entity AS n_final,
       event_id
FROM ends
WINDOW entity AS (PARTITION BY kind, entity_id)
QUALIFY event_id IS NOT NULL AND row_number() OVER (entity ORDER BY event_id NULLS FIRST) = 20
