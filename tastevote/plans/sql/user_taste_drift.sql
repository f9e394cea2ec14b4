WITH $kept,
$genres,
halves AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_ratings,
           row_number() OVER (PARTITION BY user_id ORDER BY rated_at, line_no) <= n_ratings // 2 AS early
    FROM kept
    QUALIFY n_ratings >= 20
),
angles AS (
    SELECT user_id, sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0) AS genre_similarity
    FROM (
        SELECT user_id, genre, count(*) FILTER (early) AS a, count(*) FILTER (NOT early) AS b
        FROM halves JOIN genres USING (movie_id)
        WHERE liked = 1
        GROUP BY ALL
    )
    GROUP BY user_id
)
SELECT user_id, n_ratings,
       avg(liked) FILTER (early) AS early_liked_share,
       avg(liked) FILTER (NOT early) AS late_liked_share,
       genre_similarity
FROM halves LEFT JOIN angles USING (user_id)
GROUP BY ALL
