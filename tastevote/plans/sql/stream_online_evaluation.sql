WITH $merged,
test AS (SELECT arrived_at::DATE AS run, * FROM valid_events),
train AS MATERIALIZED (
    SELECT run, user_id, movie_id, liked
    FROM (SELECT DISTINCT run FROM test) JOIN versions ON arrival_day IS NULL OR arrival_day < run
    QUALIFY row_number() OVER (
        PARTITION BY run, user_id, movie_id ORDER BY rated_at DESC, is_event DESC, serial DESC
    ) = 1
),
$served,
judged AS (SELECT run AS part, * FROM scored),
$metrics
SELECT part AS arrival_day, n_test, accuracy, "precision", recall, f1 FROM metrics
