WITH $merged,
held_out AS MATERIALIZED (
    FROM valid_events QUALIFY row_number() OVER (ORDER BY arrived_at DESC, event_id DESC) <= (count(*) OVER () + 4) // 5
),
runs AS (SELECT unnest(['current', 'candidate']) AS run),
latest AS (
    FROM versions JOIN runs ON NOT is_event OR run = 'candidate'
    WHERE NOT is_event OR serial NOT IN (SELECT event_id FROM held_out)
    QUALIFY row_number() OVER (
        PARTITION BY run, user_id, movie_id ORDER BY rated_at DESC, is_event DESC, serial DESC
    ) = 1
),
train AS MATERIALIZED (
    FROM latest SEMI JOIN users USING (user_id) SEMI JOIN movies USING (movie_id)
    QUALIFY count(*) OVER (PARTITION BY run, user_id) >= 20 AND count(*) OVER (PARTITION BY run, movie_id) >= 20
),
test AS (FROM held_out JOIN runs ON true),
variants AS (SELECT 0.1::DOUBLE AS variant),
$evidence,
sums AS (
    SELECT run, user_id, movie_id, variant, count(*) AS n, sum(ln((n_high + variant) / (n_low + variant))) AS z
    FROM evidence JOIN variants ON n_high + n_low > 0 AND history_movie_id != movie_id
    GROUP BY ALL
),
$verdicts,
judged AS (SELECT run AS part, * FROM scored),
$metrics
SELECT part AS model, (SELECT count(*) FROM train WHERE run = part) AS n_train, n_test,
       accuracy, "precision", recall, f1, row_number() OVER (ORDER BY f1 DESC, part) = 1 AS served
FROM metrics
