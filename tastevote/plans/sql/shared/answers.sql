answers AS (
    SELECT DISTINCT answer_id, user_id, movie_id,
           try_cast(
               regexp_extract(
                   answer, '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
               ) AS DOUBLE
           ) AS number
    FROM survey_answers
),
settled AS (
    SELECT user_id, movie_id, arg_min(number, answer_id) AS rating
    FROM answers
    WHERE number = 0 OR number BETWEEN 1 AND 5
    GROUP BY ALL
)
