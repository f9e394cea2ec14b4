WITH $temporal_sides,
runs AS (SELECT unnest([30, 180, 36500])::DOUBLE AS run, * FROM sides),
faded AS MATERIALIZED (
    SELECT *, pow(0.5, (max(rated_at) OVER () - rated_at) / 86400 / run) AS weight FROM runs WHERE NOT is_test
),
test AS (FROM runs WHERE is_test),
$faded_terms,
variants AS (SELECT 0 AS variant),
questions AS MATERIALIZED (FROM (SELECT run, user_id, movie_id FROM test) JOIN faded_histories USING (run, user_id)),
sums AS (
    SELECT run, user_id, movie_id, 0 AS variant, count(*) AS n, sum(weight * term) AS z
    FROM questions JOIN faded_terms USING (run, movie_id, history_movie_id, history_liked)
    GROUP BY ALL
),
$verdicts,
judged AS (SELECT run AS part, * FROM scored),
$metrics
SELECT part AS half_life_days, n_test, accuracy, "precision", recall, f1, auc FROM metrics
