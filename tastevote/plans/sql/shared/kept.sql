kept AS MATERIALIZED (
    SELECT *, (rating >= 4)::INT AS liked
    FROM ratings
    WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, line_no DESC) = 1
)
