$rating_fields,
$file_users,
$file_movies,
latest_ratings AS (
    SELECT user_id, movie_id, rating, rated_at, liked
    FROM rating_fields
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, line_id DESC) = 1
),
latest_users AS (SELECT * EXCLUDE (line_id) FROM file_users QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)),
dataset AS MATERIALIZED (
    FROM latest_ratings JOIN latest_users USING (user_id) JOIN latest_file_movies USING (movie_id)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 20 AND count(*) OVER (PARTITION BY movie_id) >= 20
)
