WITH $movie_text,
lines AS (
    SELECT source, string_split(regexp_replace(line, '\r$', ''), separator) AS f
    FROM (
        SELECT 'ratings' AS source, chr(9) AS separator, line FROM rating_lines
        UNION ALL SELECT 'users', '|', line FROM user_lines
        UNION ALL SELECT 'movies', '|', line FROM movie_text
    )
    WHERE line NOT IN ('', chr(13))
),
widths AS (
    SELECT source, len(f) AS width
    FROM lines
    GROUP BY source, width
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, width DESC) = 1
),
counts AS (
    SELECT source, field_no, count(*) AS n,
           count(*) FILTER (regexp_full_match(value, ' *')) AS n_empty,
           count(*) FILTER (regexp_full_match(value, ' *[+-]?[0-9]{1,18} *')) AS n_integer,
           count(*) FILTER (regexp_full_match(value, ' *[+-]?[0-9]+(\.[0-9]+)? *')) AS n_number
    FROM (
        SELECT source, generate_subscripts(f, 1)::INT AS field_no, unnest(f) AS value
        FROM lines JOIN widths USING (source)
        WHERE len(f) = width
    )
    GROUP BY ALL
)
SELECT source, field_no,
       CASE WHEN n_empty + n_number < n OR n_empty = n THEN 'string'
            WHEN n_number > n_integer THEN 'double'
            ELSE 'bigint' END AS inferred_type,
       n_empty, n_integer, n_number - n_integer AS n_decimal, n - n_empty - n_number AS n_text
FROM counts
