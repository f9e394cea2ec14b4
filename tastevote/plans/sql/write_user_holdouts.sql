WITH numbered AS (
    SELECT line_no, user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS user_ordinal,
           user_ordinal BETWEEN 1 AND 10 AS in_ua, user_ordinal BETWEEN 11 AND 20 AS in_ub
    FROM ratings
)
SELECT line_no, user_id, movie_id, user_ordinal,
       CASE WHEN in_ua AND row_number() OVER same_holdout <= 100000 THEN 'test' ELSE 'base' END AS ua,
       CASE WHEN in_ub AND row_number() OVER same_holdout <= 100000 THEN 'test' ELSE 'base' END AS ub
FROM numbered
WINDOW same_holdout AS (PARTITION BY in_ua, in_ub ORDER BY line_no)
