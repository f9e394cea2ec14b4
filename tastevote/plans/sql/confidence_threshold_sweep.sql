WITH $split,
$served
SELECT min_probability, count(liked) AS n_selected, count(*) FILTER (liked = 1) AS n_liked,
       coalesce(n_liked / nullif(n_selected, 0), 0) AS "precision",
       coalesce(n_liked / nullif((SELECT sum(liked) FROM test), 0), 0) AS recall
FROM (SELECT unnest([0.5, 0.53, 0.6, 0.7, 0.8, 0.9, 0.99])::DOUBLE AS min_probability)
LEFT JOIN scored ON 1 / (1 + exp(-log_odds)) >= min_probability
GROUP BY min_probability
