-- Needs train, test, and the smoothing values as variants.
$evidence,
sums AS (
    SELECT run, user_id, movie_id, variant, count(*) AS n, sum(ln((n_high + variant) / (n_low + variant))) AS z
    FROM evidence JOIN variants ON n_high + n_low > 0
    GROUP BY ALL
),
$verdicts
