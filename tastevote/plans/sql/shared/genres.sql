genres AS (
    SELECT movie_id, flag[7:] AS genre
    FROM (UNPIVOT movies ON COLUMNS('^genre_') INTO NAME flag VALUE is_set)
    WHERE is_set = 1
)
