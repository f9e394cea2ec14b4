WITH $training_lists,
found AS (
    SELECT user_id, count(*) AS n_relevant, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM test LEFT JOIN lists USING (user_id, movie_id)
    WHERE liked = 1
    GROUP BY user_id
)
SELECT user_id, n_relevant, hits, hits / 10 AS "precision", hits / n_relevant AS recall,
       gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(10, n_relevant))]) AS ndcg
FROM found
