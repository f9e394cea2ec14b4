WITH $split,
$served
SELECT least(floor(10 * probability), 9)::INT AS bucket, count(*) AS n, avg(probability) AS mean_probability,
       avg(liked) AS liked_share, avg((probability - liked) ** 2) AS brier
FROM scored
GROUP BY bucket
