$kept,
$valid_events,
versions AS MATERIALIZED (
    SELECT user_id, movie_id, rating, rated_at, liked,
           false AS is_event,
           line_no AS serial,
           NULL::DATE AS arrival_day
    FROM kept
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, liked, true, event_id, arrived_at::DATE FROM valid_events
),
merged AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, is_event DESC, serial DESC) = 1
)
