$movie_text,
file_movies AS (
    SELECT line_id,
           try_cast(trim(f[1]) AS BIGINT) AS movie_id,
           nullif(f[2], '') AS title,
           nullif(f[3], '') AS release_date,
           nullif(f[4], '') AS video_release_date, nullif(f[5], '') AS imdb_url,
           flags[1] AS genre_unknown, flags[2] AS genre_action, flags[3] AS genre_adventure,
           flags[4] AS genre_animation, flags[5] AS genre_children, flags[6] AS genre_comedy,
           flags[7] AS genre_crime, flags[8] AS genre_documentary, flags[9] AS genre_drama,
           flags[10] AS genre_fantasy, flags[11] AS genre_film_noir, flags[12] AS genre_horror,
           flags[13] AS genre_musical, flags[14] AS genre_mystery, flags[15] AS genre_romance,
           flags[16] AS genre_sci_fi, flags[17] AS genre_thriller, flags[18] AS genre_war,
           flags[19] AS genre_western
    FROM (
        SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '|') AS f,
               [try_cast(regexp_extract(flag, '^ *([01]) *$', 1) AS INT) FOR flag IN f[6:]] AS flags
        FROM movie_text
    )
    WHERE len(f) = 24 AND regexp_full_match(f[1], ' *[0-9]{1,18} *')
),
latest_file_movies AS (
    SELECT * EXCLUDE (line_id) FROM file_movies QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
)
