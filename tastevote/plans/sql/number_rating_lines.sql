SELECT line_id, file_name,
       row_number() OVER (ORDER BY line_id) AS line_position,
       row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS file_position,
       regexp_extract(line, '[^[:space:]]+') AS user_token,
       row_number() OVER (PARTITION BY user_token ORDER BY line_id) AS user_ordinal
FROM rating_lines
