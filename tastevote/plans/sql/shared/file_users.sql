file_users AS (
    SELECT line_id,
           try_cast(trim(f[1]) AS BIGINT) AS user_id,
           try_cast(regexp_extract(f[2], '^ *([0-9]{1,3}) *$', 1) AS INT) AS age,
           nullif(f[3], '') AS gender, nullif(f[4], '') AS occupation, nullif(f[5], '') AS zip_code
    FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM user_lines)
    WHERE len(f) = 5 AND regexp_full_match(f[1], ' *[0-9]{1,18} *')
)
