valid_events AS MATERIALIZED (
    SELECT DISTINCT *, (rating >= 4)::INT AS liked FROM rating_events WHERE rating BETWEEN 1 AND 5
)
