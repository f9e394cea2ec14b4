WITH $split,
variants AS (SELECT 1::DOUBLE AS variant),
$scored
SELECT actual, predicted, count(liked) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (actual, predicted)
LEFT JOIN scored ON liked = actual AND prediction = predicted
GROUP BY ALL
