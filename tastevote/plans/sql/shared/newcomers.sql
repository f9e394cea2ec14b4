$split,
$popular,
$answers,
profiles AS (
    SELECT 0 AS run, *, (rating >= 4)::INT AS liked
    FROM settled ANTI JOIN train USING (user_id)
    WHERE rating > 0 AND movie_id IN (SELECT movie_id FROM popular WHERE rank <= 5)
)
