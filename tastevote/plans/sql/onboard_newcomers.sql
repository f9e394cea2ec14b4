WITH final_model AS MATERIALIZED (
    WITH $newcomers
    SELECT run, user_id, movie_id, liked, 'member' AS status FROM train
    UNION ALL
    SELECT run, user_id, movie_id, liked, 'joined' FROM profiles
)
FROM (
    WITH train AS (FROM final_model),
    respondents AS (SELECT DISTINCT user_id FROM survey_answers),
    profiles AS (FROM train SEMI JOIN respondents USING (user_id)),
    $candidates
    SELECT user_id, coalesce(status, 'no_ratings') AS status, coalesce(n, 0) AS n_ratings,
           coalesce(movie_ids, []) AS movie_ids
    FROM respondents
    LEFT JOIN (SELECT user_id, status, count(*) AS n FROM profiles GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT user_id, list(movie_id ORDER BY rank) AS movie_ids FROM lists GROUP BY ALL) USING (user_id)
)
