rating_fields AS (
    SELECT line_id, file_name, regexp_replace(line, '\r$', '') AS text, string_split(text, chr(9)) AS f,
           try_cast(trim(f[1]) AS BIGINT) AS user_id, try_cast(trim(f[2]) AS BIGINT) AS movie_id,
           try_cast(trim(f[3]) AS DOUBLE) AS rating,
           try_cast(trim(f[4]) AS BIGINT) AS rated_at,
           (rating >= 4)::INT AS liked,
           regexp_full_match(text, '( *[0-9]{1,18} *\t){2} *[0-9]+(\.[0-9]+)? *\t *[0-9]{1,18} *')
               AND rating BETWEEN 1 AND 5 AS good
    FROM rating_lines
)
