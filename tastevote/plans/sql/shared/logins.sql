-- Needs train.
logins AS (
    SELECT request_id, user_id,
           CASE WHEN digits IS NULL THEN 'malformed'
                WHEN user_id IN (SELECT user_id FROM train) THEN 'known'
                ELSE 'unknown' END AS status
    FROM (
        SELECT request_id,
               nullif(regexp_extract(user_input, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1), '') AS digits,
               try_cast(digits AS BIGINT) AS user_id
        FROM login_requests
    )
)
