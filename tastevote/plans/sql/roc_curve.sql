WITH $split,
variants AS (SELECT 1::DOUBLE AS variant),
$scored,
steps AS (SELECT log_odds AS threshold, sum(liked) AS up, sum(1 - liked) AS across FROM scored GROUP BY ALL),
corners AS (
    SELECT threshold, (sum(up) OVER falling)::BIGINT AS tp, (sum(across) OVER falling)::BIGINT AS fp
    FROM steps
    WINDOW falling AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1 OR lead([up, across]) OVER falling IS DISTINCT FROM [up, across]
    UNION ALL SELECT NULL, 0, 0
)
SELECT row_number() OVER (ORDER BY threshold DESC NULLS FIRST) - 1 AS point, *,
       tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM corners
