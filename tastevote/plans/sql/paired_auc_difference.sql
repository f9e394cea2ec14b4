WITH $split,
variants AS (SELECT unnest([0.1, 1])::DOUBLE AS variant),
$scored,
ranks AS (
    SELECT user_id, movie_id, liked, variant,
           rank() OVER (PARTITION BY variant ORDER BY log_odds)
               + count(*) OVER (PARTITION BY variant, log_odds) / 2
               - rank() OVER (PARTITION BY variant, liked ORDER BY log_odds)
               - count(*) OVER (PARTITION BY variant, liked, log_odds) / 2 AS others_below,
           count(*) OVER (PARTITION BY variant) - count(*) OVER (PARTITION BY variant, liked) AS n_others
    FROM scored
),
placements AS (
    SELECT liked, max(others_below / nullif(n_others, 0)) FILTER (variant < 1) AS served,
           max(others_below / nullif(n_others, 0)) FILTER (variant = 1) AS evaluated
    FROM ranks
    GROUP BY user_id, movie_id, liked
)
SELECT count(*) AS n_test, avg(served) FILTER (liked = 1) AS auc_served,
       avg(evaluated) FILTER (liked = 1) AS auc_evaluated, auc_served - auc_evaluated AS difference,
       sqrt(var_samp(served - evaluated) FILTER (liked = 1) / sum(liked)
            + var_samp(served - evaluated) FILTER (liked = 0) / sum(1 - liked)) AS std_error,
       difference - 1.96 * std_error AS ci_low, difference + 1.96 * std_error AS ci_high
FROM placements
